"""Shop administration jobs over the tables in a folder (``shops``, ``usage_log``,
``shop_changes``, ``login_attempts``, ``token_grants``, ``shop_signups``,
``shop_removals``).

Jobs that change shops or the audit trail take ``state_dir``, a folder with one current
version of both tables (see :mod:`vitrine.plans.shop_state`): they start from it and publish
the next one, so jobs and nights chain. Without it a job starts from the tables in
``data_dir`` and its result stands alone. Either way nothing is changed in place, and a run
with the same requests is applied once.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import utc_literal
from vitrine.operators import shops as ops
from vitrine.plans.runs import default_out_dir, tables_signature
from vitrine.plans.shop_state import ShopState, open_state
from vitrine.settings import DEFAULT_AS_OF_UTC, DEFAULTS
from vitrine.sources import shops as src
from vitrine.sources.schemas import SHOPS, USAGE_LOG
from vitrine.sources.storage import frame_signature, run_key
from vitrine.sources.tables import table_path

AS_OF = DEFAULT_AS_OF_UTC


def _shops(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The shops: those of the current version in ``state_dir`` when given, else the stored table."""
    return open_state(spark, data_dir, state_dir).shops if state_dir else src.load_shops(spark, table_path(data_dir, "shops"))


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.load_usage_log(spark, table_path(data_dir, "usage_log"))


def load_shop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shops with the declared columns only (credentials never read). The audit trail is
    loaded too so that a missing column fails here rather than in a later job."""
    _logs(spark, data_dir)
    return _shops(spark, data_dir)


def list_shops(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """All shops by company name."""
    return ops.list_shops(_shops(spark, data_dir, state_dir))


def lookup_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing shops whose username is requested again by a sign-up."""
    signups = src.load_shop_signups(spark, table_path(data_dir, "shop_signups"))
    return ops.lookup_shops(_shops(spark, data_dir), signups, "username")


def search_shops(spark: SparkSession, data_dir: str, text: str = "moda") -> DataFrame:
    """Shops whose name or login contains a text, ignoring case."""
    return ops.search_shops(_shops(spark, data_dir), text)


def token_health(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                 minutes: int = DEFAULTS.token_minutes, state_dir: str | None = None) -> DataFrame:
    """State of each shop's ERP token: valid, expiring or missing."""
    return ops.token_health(_shops(spark, data_dir, state_dir), as_of, minutes)


def tokens_due(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
               minutes: int = DEFAULTS.token_minutes, state_dir: str | None = None) -> DataFrame:
    """Shops whose token needs a refresh now."""
    return ops.tokens_due(_shops(spark, data_dir, state_dir), as_of, minutes)


def shop_overview(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                  minutes: int = DEFAULTS.token_minutes, state_dir: str | None = None) -> DataFrame:
    """Counts of shops: all, active, inactive, valid token, other."""
    return ops.shop_overview(_shops(spark, data_dir, state_dir), as_of, minutes)


def shop_roster(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                minutes: int = DEFAULTS.token_minutes, state_dir: str | None = None) -> DataFrame:
    """Admin roster: shop, login, token badge, modules, logins, active flag."""
    return ops.shop_roster(_shops(spark, data_dir, state_dir), as_of, minutes)


def shop_entitlements(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Report modules each active shop may open."""
    return ops.shop_entitlements(_shops(spark, data_dir, state_dir))


def recent_audit_log(spark: SparkSession, data_dir: str, n: int = DEFAULTS.audit_n, tenant_id: int | None = None,
                     out_dir: str | None = None, state_dir: str | None = None) -> DataFrame:
    """The newest n audit entries of every shop id, or of one; appended entries included."""
    logs = audit_log(spark, data_dir, out_dir, state_dir)
    return ops.recent_audit_log(logs if tenant_id is None else logs.where(F.col("tenant_id") == tenant_id), n)


def _requests(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return getattr(src, f"load_{name}")(spark, table_path(data_dir, name))


def _state(spark: SparkSession, data_dir: str, out_dir: str | None, state_dir: str | None, job: str,
           *tables: str) -> tuple[ShopState, str]:
    """Where a job starts, and the key of its requests. Without a ``state_dir`` the state is the
    job's own, named for the files of all its inputs."""
    key = run_key(job, tables_signature(spark, data_dir, *tables))
    own = f"{out_dir or default_out_dir(spark)}/{job}"
    return open_state(spark, data_dir, state_dir or f"{own}/{run_key(key, tables_signature(spark, data_dir, 'shops', 'usage_log'))}"), key


def _changed_shops(state: ShopState, key: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The shops after ``change``, published once; a rerun finds them."""
    if key not in state.done:
        path = state.write("shops", change(state.shops))
        state = state.publish(key, path, shops_path=path)
    return src.load_shops(state.spark, state.done[key])


def register_shops(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   state_dir: str | None = None) -> DataFrame:
    """Validate the sign-ups and publish the shops with the accepted ones added
    (default settings). Returns one row per sign-up with ``accepted`` and ``reason``."""
    state, key = _state(spark, data_dir, out_dir, state_dir, "register_shops", "shop_signups")
    if key not in state.done:
        checks = state.write("signup_checks", ops.register_shops(state.shops, _requests(spark, data_dir, "shop_signups")))
        accepted = spark.read.parquet(checks).where(F.col("accepted"))
        shops = state.write("shops", state.shops.unionByName(ops.new_shop_rows(accepted)))
        state = state.publish(key, checks, shops_path=shops)
    return spark.read.parquet(state.done[key]).select("tenant_id", "username", "accepted", "reason")


def apply_shop_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       state_dir: str | None = None) -> DataFrame:
    """Merge the change requests into the shops, publish and return them."""
    state, key = _state(spark, data_dir, out_dir, state_dir, "apply_shop_changes", "shop_changes")
    return _changed_shops(state, key, lambda shops: ops.apply_shop_changes(shops, _requests(spark, data_dir, "shop_changes")))


def login_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 state_dir: str | None = None) -> DataFrame:
    """Apply successful sign-ins to the counters and publish the shops with every column."""
    state, key = _state(spark, data_dir, out_dir, state_dir, "login_rollup", "login_attempts")
    shops = _changed_shops(state, key, lambda s: ops.login_rollup(s, _requests(spark, data_dir, "login_attempts")))
    return shops.select("tenant_id", "is_active", "last_login", "login_count")


def apply_token_grants(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       state_dir: str | None = None) -> DataFrame:
    """Set token expiries from the latest grants and publish the shops with every column."""
    state, key = _state(spark, data_dir, out_dir, state_dir, "apply_token_grants", "token_grants")
    shops = _changed_shops(state, key, lambda s: ops.apply_token_grants(s, _requests(spark, data_dir, "token_grants")))
    return shops.select("tenant_id", "token_expires_at")


def _purged(state: ShopState, key: str, shops: DataFrame, removals: DataFrame, entries: str | None = None,
            **changed) -> ShopState:
    """Publish ``shops`` and the audit trail (with the new ``entries``) without the removed shops. The
    trail is rewritten only where somebody is removed; else the entries are added beside it."""
    paths = (*state.log_paths, entries) if entries else state.log_paths
    if not removals.isEmpty():
        shops, logs = ops.purge_shops(shops, src.load_usage_log(state.spark, list(paths)), removals)
        paths = (state.write("usage_log", logs),)
    path = state.write("shops", shops)
    return state.publish(key, path, shops_path=path, log_paths=paths, **changed)


def purge_shops(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                state_dir: str | None = None) -> DataFrame:
    """Delete the requested shops and all their audit entries; both tables are published
    together. Returns the remaining shops."""
    state, key = _state(spark, data_dir, out_dir, state_dir, "purge_shops", "shop_removals")
    if key not in state.done:
        last = state.logs.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0] if state.last_log_id is None else state.last_log_id
        state = _purged(state, key, state.shops, _requests(spark, data_dir, "shop_removals"), last_log_id=last)
    return src.load_shops(spark, state.done[key]).select("tenant_id", "company_name", "username", "is_active")


NIGHTLY_REQUESTS = ("shop_signups", "shop_changes", "token_grants", "login_attempts", "shop_removals")


def _night(state: ShopState, key: str, as_of: datetime, requests: dict[str, DataFrame]) -> ShopState:
    """One night's requests applied to the current version and published as the next."""
    if key in state.done:
        return state
    spark, changes, grants = state.spark, requests["shop_changes"], requests["token_grants"]
    checked = spark.read.parquet(state.write("signup_checks", ops.register_shops(state.shops, requests["shop_signups"])))
    accepted = checked.where(F.col("accepted"))
    edited = ops.apply_shop_changes(state.shops.unionByName(ops.new_shop_rows(accepted)), changes)
    first_grants = edited.where(F.col("token_expires_at").isNull()).join(grants, "tenant_id", "left_semi")
    entries, last = state.numbered(ops.audit_entries(accepted, changes, edited, as_of, first_grants))
    current = ops.login_rollup(ops.apply_token_grants(edited, grants), requests["login_attempts"])
    return _purged(state, key, current, requests["shop_removals"], entries, last_log_id=last)


def nightly_shop_refresh(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, out_dir: str | None = None,
                         state_dir: str | None = None) -> DataFrame:
    """Apply the night's sign-ups, edits, token grants, sign-ins and removals in this order, each
    to the shops left by the one before, and keep the audit trail in step. Returns the shops.

    Both tables are published together; the reason for each rejected sign-up is written beside
    them. With a ``state_dir`` each night starts from what the night before left."""
    state, key = _state(spark, data_dir, out_dir, state_dir, "nightly_shop_refresh", *NIGHTLY_REQUESTS)
    key = run_key(key, as_of.isoformat())
    requests = {name: _requests(spark, data_dir, name) for name in NIGHTLY_REQUESTS}
    return src.load_shops(spark, _night(state, key, as_of, requests).done[key])


def catch_up_shop_nights(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, nights: int = 3,
                         out_dir: str | None = None, state_dir: str | None = None) -> DataFrame:
    """Run the nightly refresh for each of the last ``nights`` nights in turn; returns the audit trail.

    A night handles the requests dated before its time that no earlier night has handled. Shop
    changes carry no date and belong to the last night. A rerun after a stop goes on with the
    first night that is not published."""
    state, key = _state(spark, data_dir, out_dir, state_dir, "catch_up_shop_nights", *NIGHTLY_REQUESTS)
    dated = {"shop_signups": "submitted_at", "token_grants": "granted_at", "login_attempts": "ts", "shop_removals": "requested_at"}
    for night in range(nights - 1, -1, -1):
        now = as_of - timedelta(days=night)
        requests = {"shop_changes": _requests(spark, data_dir, "shop_changes").where(F.lit(night == 0))}
        for name, column in dated.items():
            rows = _requests(spark, data_dir, name).where(F.col(column) < utc_literal(now))
            requests[name] = rows if night == nights - 1 else rows.where(F.col(column) >= utc_literal(now - timedelta(days=1)))
        state = _night(state, run_key(key, as_of.isoformat(), nights, night), now, requests)
    return state.logs


def import_shop_dump(shops: DataFrame, logs: DataFrame, as_of: datetime = AS_OF, minutes: int = DEFAULTS.token_minutes,
                     out_dir: str | None = None, zone: str = "America/Sao_Paulo", state_dir: str | None = None) -> DataFrame:
    """Bring in ``shops`` and the audit trail ``logs`` of a dump whose times carry no zone and are
    wall-clock times in ``zone``. Both tables are published together with correct instants and
    without any credential columns. Returns the shops with the state of their token."""
    spark = shops.sparkSession
    key = run_key(zone, *frame_signature(shops, logs))
    state = open_state(spark, "", state_dir or f"{out_dir or default_out_dir(spark)}/import_shop_dump/{key}")
    if key not in state.done:
        paths = state.write("shops", src.with_instants(shops, SHOPS, zone)), state.write("usage_log", src.with_instants(logs, USAGE_LOG, zone))
        state = state.publish(key, paths[0], shops_path=paths[0], log_paths=paths[1:], last_log_id=None)
    imported = spark.read.parquet(state.done[key])
    columns = imported.columns
    after = columns.index("token_expires_at") + 1
    return imported.select(*columns[:after], ops.token_status(as_of, minutes).alias("token_status"), *columns[after:])


def _trail(spark: SparkSession, data_dir: str, out_dir: str | None, state_dir: str | None) -> ShopState:
    """The state that holds the audit trail: the given one, else that of the stored log, kept in ``out_dir``."""
    own = f"{out_dir or default_out_dir(spark)}/audit_log/{run_key(table_path(data_dir, 'usage_log'))}"
    return open_state(spark, data_dir, state_dir or own)


def audit_log(spark: SparkSession, data_dir: str, out_dir: str | None = None, state_dir: str | None = None) -> DataFrame:
    """The audit trail as readers see it: the stored log plus every committed append."""
    return _trail(spark, data_dir, out_dir, state_dir).logs


def _append(state: ShopState, entries: DataFrame, key: str) -> DataFrame:
    """Add ``entries`` (``tenant_id, action, ts``) as files beside the existing trail, which is never
    rewritten. What has the same key is appended once."""
    if key not in state.done:
        path, last = state.numbered(entries)
        state = state.publish(key, path, log_paths=(*state.log_paths, path), last_log_id=last)
    return state.spark.read.parquet(state.done[key])


def append_audit_log(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                     out_dir: str | None = None, state_dir: str | None = None) -> DataFrame:
    """Record accepted registrations and edited shops in the audit trail.

    The new rows are keyed by the inputs, so a rerun after a stop appends nothing twice."""
    state, shops, changes = _trail(spark, data_dir, out_dir, state_dir), _shops(spark, data_dir, state_dir), _requests(spark, data_dir, "shop_changes")
    accepted = ops.register_shops(shops, _requests(spark, data_dir, "shop_signups")).where(F.col("accepted"))
    key = run_key("append_audit_log", as_of.isoformat(), tables_signature(spark, data_dir, "shop_signups", "shop_changes"))
    return _append(state, ops.audit_entries(accepted, changes, shops, as_of), key)


def record_actions(spark: SparkSession, data_dir: str, actions: DataFrame, out_dir: str | None = None,
                   state_dir: str | None = None) -> DataFrame:
    """Append any ``actions`` (``tenant_id, action, ts``, read from files), such as a connection
    test or a first authorisation, to the audit trail; the same files are appended once."""
    key = run_key("record_actions", *frame_signature(actions))
    return _append(_trail(spark, data_dir, out_dir, state_dir), actions.select("tenant_id", "action", "ts"), key)
