"""Plan shape: Python stays in one Arrow-batched stage, filters and pruning reach the scan."""

import io
from contextlib import redirect_stdout

from rivulet.plans import ingest, traffic


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_table_projection_plan(spark, sf001):
    plan = _plan(ingest.table_rows(spark, sf001, "searches"))
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython (") == 1
    assert "EqualTo(topic,ods_log_search_s)" in plan


def test_flagship_reads_only_needed_columns(spark, sf001):
    plan = _plan(traffic.daily_page_views_by_site_lang(spark, sf001))
    assert plan.count("ArrowEvalPython (") == 1
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
