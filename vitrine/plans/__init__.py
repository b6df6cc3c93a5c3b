"""Jobs: the dashboard reports, exports, admin snapshots and the nightly refresh."""
