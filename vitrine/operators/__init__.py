"""Composable ``DataFrame -> DataFrame`` operators of the three dashboard reports and the admin jobs."""
