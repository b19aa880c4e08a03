"""Each plan that has expected-result SQL returns exactly the rows the SQL states,
on a regular scale and on the table copy full of nulls and repeats."""

import os

import pytest

from streamtally.plans import metrics, metrics_sql, outputs, outputs_sql, progress, progress_sql, records, records_sql
from tests.compare import same_rows
from tests.conftest import data_dir, duck_for

PAIRS = []
for plans, sqls in ((records, records_sql), (progress, progress_sql), (metrics, metrics_sql),
                    (outputs, outputs_sql)):
    for name in dir(sqls):
        if name.endswith("_SQL") and not name.startswith("_"):
            PAIRS.append((name[:-4].lower(), getattr(plans, name[:-4].lower()), getattr(sqls, name)))

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,plan,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_expected_sql(spark, folder, name, plan, sql):
    path = os.path.join(data_dir(), folder)
    got = plan(spark, path)
    con = duck_for(path)
    want = con.execute(sql)
    want_cols = [d[0] for d in want.description]
    want_rows = want.fetchall()
    assert got.columns == want_cols
    ok, why = same_rows(got.collect(), want_rows)
    assert ok, why
