"""Shop administration jobs on small made-up tables (names and logins are invented)."""

from datetime import datetime, timedelta, timezone

import pytest

from tests.tables import make_tables
from vitrine.plans import shop_jobs
from vitrine.plans.shop_state import VersionTaken, open_state

UTC = timezone.utc
AS_OF = datetime(2026, 7, 1, tzinfo=UTC)


def shop(tid, name="Loja", user=None, expires=None, active=True, cmd=True, inv=False, perf=False,
         last=None, count=0):
    return (tid, name, user or f"user_{tid}", expires, active, cmd, inv, perf, last, count)


def test_token_states_and_overview(spark):
    folder = make_tables(spark, shops=[
        shop(1, expires=None), shop(2, expires=AS_OF - timedelta(days=1)),
        shop(3, expires=AS_OF + timedelta(minutes=10)), shop(4, expires=AS_OF + timedelta(minutes=11)),
    ])
    got = {r.tenant_id: r.token_status for r in shop_jobs.token_health(spark, folder).collect()}
    assert got == {1: "expired", 2: "expiring", 3: "expiring", 4: "valid"}
    assert sorted(r.tenant_id for r in shop_jobs.tokens_due(spark, folder).collect()) == [1, 2, 3]
    assert tuple(shop_jobs.shop_overview(spark, folder).first()) == (4, 4, 0, 1, 3)
    roster = {r.tenant_id: (r.token, r.modulos_ativos, r.ativo) for r in shop_jobs.shop_roster(spark, folder).collect()}
    assert roster[4] == ("🟢", "🏠", "Sim") and roster[3][0] == "🟡" and roster[1][0] == "🔴"


def test_search_listing_and_entitlements(spark):
    folder = make_tables(spark, shops=[
        shop(1, "Loja MODA Viva", cmd=False), shop(2, "Modá Bella", user="x2", inv=True, perf=True),
        shop(3, "Casa", user="moda_3", active=False, inv=True), shop(4, "casa", user="u4"),
    ])
    assert sorted(r.tenant_id for r in shop_jobs.search_shops(spark, folder).collect()) == [1, 3]
    assert sorted(r.tenant_id for r in shop_jobs.search_shops(spark, folder, "").collect()) == [1, 2, 3, 4]
    assert [r.tenant_id for r in shop_jobs.list_shops(spark, folder).collect()] == [3, 1, 2, 4]
    ent = sorted(tuple(r) for r in shop_jobs.shop_entitlements(spark, folder).collect())
    assert ent == [(2, "commander"), (2, "inventory"), (2, "performance"), (4, "commander")]


def test_register_shops_reasons(spark, out_dir):
    folder = make_tables(spark, shops=[shop(1, user="taken")], shop_signups=[
        (10, " ", "a", AS_OF), (11, "Ok", "\t", AS_OF), (12, "Ok", "taken", AS_OF), (1, "Ok", "fresh1", AS_OF),
        (14, "Ok", "dup", AS_OF), (13, "Ok", "dup", AS_OF), (15, None, "dup", AS_OF), (16, "Ok", "Taken", AS_OF),
    ])
    got = {r.tenant_id: r.reason for r in shop_jobs.register_shops(spark, folder, out_dir).collect()}
    assert got == {10: "blank_company_name", 11: "blank_username", 12: "username_taken", 1: "id_taken",
                   14: "duplicate_in_batch", 13: None, 15: "blank_company_name", 16: None}


def test_apply_shop_changes_merges_flags_independently(spark, out_dir):
    folder = make_tables(spark, shops=[shop(1), shop(2, active=False)], shop_changes=[
        (1, 1, False, None, None, None), (2, 1, None, None, True, None), (3, 1, True, None, None, None),
        (4, 1, None, None, None, None), (5, 99, False, False, False, False),
    ])
    rows = {r.tenant_id: r for r in shop_jobs.apply_shop_changes(spark, folder, out_dir).collect()}
    assert len(rows) == 2
    assert (rows[1].is_active, rows[1].access_commander, rows[1].access_inventory) == (True, True, True)
    assert rows[2].is_active is False
    again = shop_jobs.apply_shop_changes(spark, folder, out_dir)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows.values()))


def test_login_rollup_counts_distinct_successes_of_active_shops(spark, out_dir):
    t = datetime(2026, 6, 1, tzinfo=UTC)
    folder = make_tables(spark, shops=[shop(1, last=t + timedelta(days=9), count=5), shop(2, active=False),
                                       shop(3, last=None, count=0)],
                         login_attempts=[(1, t, True), (1, t, True), (1, t + timedelta(days=1), True),
                                         (1, t + timedelta(days=2), False), (2, t, True), (3, t, True), (77, t, True)])
    rows = {r.tenant_id: r for r in shop_jobs.login_rollup(spark, folder, out_dir).collect()}
    assert rows[1].login_count == 7 and rows[1].last_login.replace(tzinfo=None) == datetime(2026, 6, 10)
    assert rows[2].login_count == 0 and rows[3].login_count == 1
    assert rows[3].last_login.replace(tzinfo=None) == datetime(2026, 6, 1)


def test_token_grants_take_latest_grant(spark, out_dir):
    t = datetime(2026, 6, 1, tzinfo=UTC)
    folder = make_tables(spark, shops=[shop(1), shop(2, expires=t), shop(3)],
                         token_grants=[(1, t, None), (1, t + timedelta(hours=1), 0), (3, t, 60), (3, t, 120),
                                       (99, t, 10)])
    rows = {r.tenant_id: r.token_expires_at.replace(tzinfo=None) if r.token_expires_at else None
            for r in shop_jobs.apply_token_grants(spark, folder, out_dir).collect()}
    assert rows == {1: datetime(2026, 6, 1, 1), 2: datetime(2026, 6, 1), 3: datetime(2026, 6, 1, 0, 2)}


def test_purge_publishes_both_tables_together(spark, out_dir):
    t = datetime(2026, 6, 1, tzinfo=UTC)
    folder = make_tables(spark, shops=[shop(1), shop(2), shop(3)],
                         usage_log=[(1, 1, "login", t), (2, 2, "login", t), (3, 5, "x", t)],
                         shop_removals=[(2, t), (2, t), (42, t)])
    left = sorted(r.tenant_id for r in shop_jobs.purge_shops(spark, folder, out_dir).collect())
    assert left == [1, 3]
    from vitrine.sources.storage import list_subfolders
    key = list_subfolders(spark, f"{out_dir}/purge_shops")[0]
    state = open_state(spark, folder, f"{out_dir}/purge_shops/{key}")
    assert sorted(r.log_id for r in state.logs.collect()) == [1, 3]
    assert sorted(r.tenant_id for r in state.shops.collect()) == [1, 3]


def test_recent_audit_log_and_append(spark, out_dir):
    t = datetime(2026, 6, 1, tzinfo=UTC)
    logs = [(i, 1, "a", t + timedelta(minutes=i // 2)) for i in range(1, 8)] + [(50, 9, "b", t)]
    folder = make_tables(spark, shops=[shop(1, user="u1")], usage_log=logs,
                         shop_changes=[(1, 1, True, None, None, None), (2, 1, None, True, None, None),
                                       (3, 404, True, None, None, None)],
                         shop_signups=[(20, "Nova", "nova", t), (21, "Dup", "u1", t)])
    recent = sorted(r.log_id for r in shop_jobs.recent_audit_log(spark, folder, 3).collect())
    assert recent == [5, 6, 7, 50]
    appended = sorted((r.tenant_id, r.action, r.log_id) for r in shop_jobs.append_audit_log(spark, folder,
                                                                                           out_dir=out_dir).collect())
    assert [(a, b) for a, b, _ in appended] == [(1, "Atualização de cliente"), (20, "Cadastro de cliente")]
    assert sorted(i for _, _, i in appended) == [51, 52]
    again = shop_jobs.append_audit_log(spark, folder, out_dir=out_dir)
    assert again.count() == 2 and again.inputFiles() == shop_jobs.append_audit_log(spark, folder,
                                                                                  out_dir=out_dir).inputFiles()


def test_shop_tables_never_expose_credentials(spark):
    from pyspark.sql import functions as F
    import pytest
    from vitrine.sources.tables import MissingColumnsError
    folder = make_tables(spark, shops=[shop(1)])
    # Made-up credential values, only to check that they are never read.
    leaky = (spark.read.parquet(f"{folder}/shops.parquet")
             .withColumn("password_hash", F.lit("fake-hash")).withColumn("access_token", F.lit("fake-token"))
             .withColumn("client_secret", F.lit("fake-secret")))
    leaky.write.parquet(f"{folder}/leaky/shops.parquet")
    make_usage = spark.read.parquet(f"{folder}/usage_log.parquet")
    make_usage.write.parquet(f"{folder}/leaky/usage_log.parquet")
    cols = shop_jobs.load_shop_tables(spark, f"{folder}/leaky").columns
    assert not {"password_hash", "access_token", "client_secret"} & set(cols)
    leaky.drop("username").write.parquet(f"{folder}/broken/shops.parquet")
    make_usage.write.parquet(f"{folder}/broken/usage_log.parquet")
    with pytest.raises(MissingColumnsError, match="username"):
        shop_jobs.load_shop_tables(spark, f"{folder}/broken")


def test_audit_log_includes_committed_appends(spark, out_dir):
    t = datetime(2026, 6, 1, tzinfo=UTC)
    folder = make_tables(spark, shops=[shop(1)], usage_log=[(1, 1, "login", t)],
                         shop_signups=[(20, "Nova", "nova", t)])
    assert shop_jobs.audit_log(spark, folder, out_dir).count() == 1
    shop_jobs.append_audit_log(spark, folder, out_dir=out_dir)
    shop_jobs.append_audit_log(spark, folder, out_dir=out_dir)
    assert sorted(r.log_id for r in shop_jobs.audit_log(spark, folder, out_dir).collect()) == [1, 2]


def test_snapshot_jobs_chain(spark, out_dir):
    t = datetime(2026, 6, 1, tzinfo=UTC)
    folder = make_tables(spark, shops=[shop(1, active=False, count=1), shop(2, count=1)],
                         shop_changes=[(1, 1, True, None, None, None), (2, 2, False, None, None, None)],
                         login_attempts=[(1, t, True), (2, t, True)])
    shop_jobs.apply_shop_changes(spark, folder, state_dir=out_dir)
    after = {r.tenant_id: r.login_count
             for r in shop_jobs.login_rollup(spark, folder, state_dir=out_dir).collect()}
    # Shop 1 became active and counts its sign-in; shop 2 became inactive and does not.
    assert after == {1: 2, 2: 1}


def test_any_action_is_recorded_once(spark, out_dir):
    t = datetime(2026, 6, 1, tzinfo=UTC)
    folder = make_tables(spark, shops=[shop(1)], usage_log=[(7, 1, "login", t)])
    spark.createDataFrame([(1, "connection test", t), (2, "first authorisation", t)],
                          "tenant_id long, action string, ts timestamp").write.parquet(f"{out_dir}/actions")
    for _ in range(2):
        shop_jobs.record_actions(spark, folder, spark.read.parquet(f"{out_dir}/actions"), out_dir)
    found = shop_jobs.audit_log(spark, folder, out_dir).collect()
    assert sorted((r.log_id, r.action) for r in found) == [(7, "login"), (8, "connection test"), (9, "first authorisation")]


def test_token_expiry_without_a_zone_is_local_time(spark):
    from vitrine.sources.shops import load_shops
    t = datetime(2026, 6, 1, 12, tzinfo=UTC)
    folder = make_tables(spark, shops=[shop(1, expires=t)])
    shops = load_shops(spark, f"{folder}/shops.parquet", expiry_zone="America/Sao_Paulo")
    hour = shops.selectExpr("unix_timestamp(token_expires_at) AS at").first().at
    assert hour == int(t.timestamp()) + 3 * 3600


def test_nightly_refresh_applies_every_step_to_what_the_one_before_left(spark, out_dir):
    t = datetime(2026, 6, 1, tzinfo=UTC)
    folder = make_tables(
        spark, shops=[shop(1), shop(2), shop(3)], usage_log=[(1, 1, "login", t), (9, 2, "login", t)],
        shop_signups=[(20, "Nova", "nova", t), (21, " ", "x", t), (22, "Outra", "outra", t)],
        shop_changes=[(1, 20, None, None, True, None), (2, 1, False, None, None, None)],
        token_grants=[(20, t, 60)], login_attempts=[(20, t, True), (1, t, True)],
        shop_removals=[(2, t), (22, t)])
    left = {r.tenant_id: r for r in shop_jobs.nightly_shop_refresh(spark, folder, out_dir=out_dir).collect()}
    assert set(left) == {1, 3, 20}
    new = left[20]
    assert new.access_inventory and new.login_count == 1 and new.token_expires_at is not None
    assert not left[1].is_active and left[1].login_count == shop(1)[-1]  # no sign-in once switched off

    from vitrine.sources.storage import list_subfolders
    base = f"{out_dir}/nightly_shop_refresh/{list_subfolders(spark, f'{out_dir}/nightly_shop_refresh')[0]}"
    log = sorted((r.log_id, r.tenant_id) for r in open_state(spark, folder, base).logs.collect())
    assert log[0] == (1, 1) and all(i > 9 for i, _ in log[1:])
    # One edit of shop 1; registration, edit and first grant of shop 20.
    assert sorted(tenant for _, tenant in log[1:]) == [1, 20, 20, 20]
    again = shop_jobs.nightly_shop_refresh(spark, folder, out_dir=out_dir)
    assert again.count() == 3 and len(list_subfolders(spark, f"{out_dir}/nightly_shop_refresh")) == 1


def test_nights_chain_through_the_current_version(spark, out_dir):
    t, nights = datetime(2026, 6, 1, tzinfo=UTC), [datetime(2026, 6, 2, tzinfo=UTC), datetime(2026, 6, 3, tzinfo=UTC)]
    first = make_tables(spark, shops=[shop(1), shop(2, user="free")], usage_log=[(1, 1, "login", t), (9, 2, "login", t)],
                        shop_signups=[(20, "Nova", "nova", t), (21, "Outra", "free", t)], login_attempts=[(1, t, True)],
                        shop_removals=[(2, t)])
    second = make_tables(spark, shop_signups=[(22, "Outra", "free", t)], shop_changes=[(1, 20, None, True, None, None)])
    for _ in range(2):  # a rerun applies nothing twice
        shop_jobs.nightly_shop_refresh(spark, first, nights[0], state_dir=out_dir)
    after_one = {r.log_id: r for r in shop_jobs.audit_log(spark, first, state_dir=out_dir).collect()}
    left = {r.tenant_id: r for r in shop_jobs.nightly_shop_refresh(spark, second, nights[1], state_dir=out_dir).collect()}
    after_two = shop_jobs.audit_log(spark, first, state_dir=out_dir).collect()
    assert set(left) == {1, 20, 22} and left[1].login_count == shop(1)[-1] + 1
    assert set(after_one.values()) <= set(after_two)
    assert sorted((r.log_id, r.tenant_id) for r in after_two) == [(1, 1), (10, 20), (11, 20), (12, 22)]
    assert {r.tenant_id for r in shop_jobs.recent_audit_log(spark, first, state_dir=out_dir).collect()} == {1, 20, 22}


def test_a_version_is_published_once(spark, out_dir):
    folder = make_tables(spark, shops=[shop(1)])
    state = open_state(spark, folder, out_dir)
    state.publish("a", "x")
    with pytest.raises(VersionTaken):
        state.publish("b", "y")
    assert set(open_state(spark, folder, out_dir).done) == {"a"}


def test_missed_nights_are_caught_up_in_order(spark, out_dir):
    days = [datetime(2026, 6, 27 + i, 12, tzinfo=UTC) for i in range(4)]
    folder = make_tables(
        spark, shops=[shop(1), shop(2, user="free")], usage_log=[(5, 1, "login", days[0]), (90, 2, "login", days[0])],
        shop_signups=[(20, "A", "free", days[0]), (21, "B", "free", days[2]), (22, "C", "c", days[0])],
        shop_changes=[(1, 22, False, None, None, None)], token_grants=[(22, days[1], 60), (1, days[3], 60)],
        shop_removals=[(2, days[0]), (22, days[3])])
    found = shop_jobs.catch_up_shop_nights(spark, folder, out_dir=out_dir).collect()
    # Shop 22 leaves on the last night with all of its entries; its ids are not given again.
    assert sorted((r.log_id, r.tenant_id, r.action, r.ts.day) for r in found) == [
        (5, 1, "login", 27), (93, 21, "Cadastro de cliente", 30), (94, 1, "Primeira autorização do ERP", 1)]
    again = shop_jobs.catch_up_shop_nights(spark, folder, out_dir=out_dir)
    assert sorted(again.inputFiles()) == sorted(shop_jobs.catch_up_shop_nights(spark, folder, out_dir=out_dir).inputFiles())
