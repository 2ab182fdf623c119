"""Write paths: backfill, streaming routes, replay safety, day rebuilds, schemas."""

import os

import pytest
from pyspark.sql import functions as F

from rivulet.operators import sinks
from rivulet.operators.tables import TABLES
from rivulet.plans import backfill
from rivulet.plans.ingest import load_table, table_rows
from rivulet.sources import offsets
from rivulet.sources.archive import read_messages
from rivulet.streaming import flows

# Declared columns of the ten tables, written out here independently of the table specs.
EXPECTED_COLUMNS = {
    "recommendations": "name id vid usrid sid vt ip ua f d refurl ulevel aid u cou uuid cid site lang "
                       "operation_system browser_version imploc browser pic algo cytpe dt",
    "page_views": "name id vid usrid sid vt ip ua f d refurl ulevel aid u cou uuid pt lpid activity supplierid pic "
                  "pos clkloc type cid catepubid picl pril pnl spcst wdc rnl ttp imploc site lang ordlang "
                  "operation_system version lastvisittime pvn vnum pagedur session subpt dt event",
    "searches": "name id vid usrid sid vt ip ua f d refurl ulevel aid u cou uuid schkw schtype dcid cid recomdcids "
                "cids ass sorttype rsnum pagenum page itemnum relsch ft_vipdiscount ft_customerreview ft_minprice "
                "ft_maxprice site lang ordlang operation_system search_keywords_md5 abtest ft_dispro ft_ispromotion "
                "ft_oneday ft_sevenreturn ft_wholesaleonly ft_minorder ft_freeshipping ft_selleronline "
                "ft_descpledge gallery ft_shipall ft_shipmethodnote ft_shipcountry ft_shipCountryName totalPro "
                "crumbs ft_singleonly algo ft_sponsor dt",
    "product_impressions": "name id vid usrid sid vt ip ua f d refurl ulevel aid u cou uuid pid pic dispcid pname "
                           "ptype pos price page imploc plink supplierid sname cid schtype schkw site lang ordlang "
                           "operation_system psum feedback qs slink proctime minorder ifspring iffreeship ifstock "
                           "iffac ifcou ifdp if48h ifgold ifban online msge bpic prozone pubcid srs adgroup_id "
                           "campaign_id dt",
    "clicks": "name id vid usrid has_usrid sid vt ip ua f d refurl refpvid pvid ulevel aid u cou site lang page_type "
              "location position attach deviceid activityid item_code lastvt pvn vnum pagedur sessionid dt",
    "subject_impressions": "name id vid usrid sid vt ip ua f d refurl refpvid pvid ulevel aid u cou site lang uuid "
                           "pos subjectid subjecttype subjectextend subjecturl subjectname subjecttitle "
                           "subjectsubtitle dt",
    "app_actions": "name vid usrid vt cou ua f ulevel aid position loc screen clientid categoryid itemcode field13 "
                   "field14 field15 dt",
    "app_devices": "name sessionid vt site appid appver channel sdkver userid guid imei module screen density mac "
                   "udid advertid vendorid ismobile isp ip nettype netstatus sim tel longitude latitude locprov "
                   "platform os iscrack ln timezone requesttime dt",
    "app_events": "name vt imei guid site currevent isfirst eventtime duration defineid pageid prepageid sessionid "
                  "userid eventid pagedur moduleid modulecnt firstvt lastvt tpvn svum tclk sclk activityid pushid "
                  "d1coce itemcode ptype coupon rfxno cid schkw f lang dt",
    "app_events_ios": "name vt vid usrid sid ip ua aid u refurl platform an site lang eventtime dur defineid "
                      "eventname firstvt lastvt tpvn svum tclk sclk appver activityid pushid d1coce itemcode ptype "
                      "coupon rfxno cid schkw f dt",
}
NON_STRING = {"id": "int", "vt": "bigint", "ip": "bigint", "has_usrid": "boolean"}
PLAIN_TAG_IP = {"app_devices"}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _expected_type(table, column):
    if column == "ip" and table in PLAIN_TAG_IP:
        return "string"
    return NON_STRING.get(column, "string")


def test_schemas_of_backfilled_tables(spark, small, scratch):
    got = backfill.check_table_schemas(spark, small, scratch).collect()
    by_table = {}
    for r in sorted(got, key=lambda r: (r.table, r.position)):
        by_table.setdefault(r.table, []).append((r.column, r.type))
    assert set(by_table) == set(EXPECTED_COLUMNS)
    for table, cols in EXPECTED_COLUMNS.items():
        assert by_table[table] == [(c, _expected_type(table, c)) for c in cols.split()], table


def test_replayed_batch_does_not_duplicate(spark, small, scratch):
    spec = TABLES["clicks"]
    write = flows.route_writer(spec, spec.topic, scratch)
    messages = read_messages(spark, small).where(F.col("topic") == spec.topic)
    write(messages, 0)
    first = flows.read_stream_table(spark, "clicks", scratch).count()
    ledger_path = f"{scratch}/{flows.LEDGER}"
    # A crash after the data write but before the ledger: drop the ledger and replay the batch.
    spark.read.parquet(ledger_path).limit(0).write.mode("overwrite").parquet(ledger_path)
    write(messages, 0)
    assert flows.read_stream_table(spark, "clicks", scratch).count() == first
    # A replay after the ledger was written reads nothing new.
    write(messages, 0)
    assert flows.read_stream_table(spark, "clicks", scratch).count() == first
    assert first == messages.select("partition", "offset").distinct().count() - spark.read.parquet(
        f"{scratch}/{flows.QUARANTINE}").count()


def test_empty_batch_writes_nothing(spark, small, scratch):
    spec = TABLES["searches"]
    write = flows.route_writer(spec, spec.topic, scratch)
    write(read_messages(spark, small).where(F.lit(False)), 3)
    assert not os.path.exists(f"{scratch}/searches")


def test_rebuild_day_is_idempotent(spark, small, scratch):
    first = {r.dt: r.rows for r in backfill.rebuild_day_partition(spark, small, out_dir=scratch).collect()}
    backfill.rebuild_day(spark, small, "searches", "2026-03-09", f"{scratch}/searches")
    again = {r.dt: r.rows for r in spark.read.schema(TABLES["searches"].schema).parquet(
        f"{scratch}/searches").groupBy("dt").count().withColumnRenamed("count", "rows").collect()}
    want = {r.dt: r[1] for r in table_rows(spark, small, "searches").groupBy("dt").count().collect()}
    assert first == want == again


@pytest.mark.parametrize("table", ["page_views", "app_events"])
def test_loaded_table_has_the_archive_rows(spark, odd, scratch, table):
    want = table_rows(spark, odd, table)
    got = load_table(spark, odd, table, scratch)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    # Another run over the same archive finds nothing new.
    assert load_table(spark, odd, table, scratch).count() == want.count()


def test_ledger_resumes_after_the_recorded_batch(spark, odd, scratch):
    rows = offsets.record_offsets(spark, odd, out_dir=scratch).collect()
    ends = {(r.topic, r.partition): r[2] for r in spark.read.parquet(f"{scratch}/messages").groupBy(
        "topic", "partition").agg(F.max("offset")).collect()}
    assert {(r.topic, r.partition): r.next_offset - 1 for r in rows} == ends and len(rows) == len(ends)


def test_compaction_reaches_partitions_with_odd_names(spark, scratch):
    spec = TABLES["page_views"]
    path = f"{scratch}/page_views"
    events = [None, "a:b", "x=y/z", "plain"]
    for _ in range(3):
        rows = spark.createDataFrame([(e, "2026-03-01", i) for e in events for i in range(5)], "event string, dt string, id int")
        rows = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in spec.schema.fields])
        sinks.append_by_day(rows, spec, path)
    got = {r.event: r.rows for r in backfill.compact_table(spark, path).collect()}
    assert got == {e: 15 for e in events}
    assert {r.files for r in sinks.partition_file_stats(spark, spec, path).collect()} == {1}
