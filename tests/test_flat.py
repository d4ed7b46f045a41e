"""The flat CSV job against plain SQL; the CSV round trip keeps values, blanks and nulls."""

from __future__ import annotations

import pytest

from shelterstar.plans import aligned_sql, flat
from tests.conftest import canon, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    got = flat.flat_clean_export(spark, root, str(tmp_path))
    assert canon(got.collect()) == canon(duck(root).sql(aligned_sql.FLAT_CLEAN_EXPORT_SQL).fetchall())


def test_round_trip_keeps_odd_text(spark, tmp_path):
    # made-up rows for the test: quotes, commas, blanks, unicode, nulls
    rows = [(1, 'A1', ' Bo "Jr", ', None, None, 'Adoption', None, 'Cat', '1 year', 'Mix', 'Black', 'Jan', '2020', None),
            (2, 'A2 ', 'Zoë', '01/01/2020 01:00:00 AM', '01/01/2019', None, 'Foster', 'Dog', None, 'A, B', 'Tan ', 'Feb', None, 'Intact Male')]
    df = spark.createDataFrame(rows, flat.FLAT_SCHEMA)
    flat.write_flat_csv(df, str(tmp_path / "out"))
    assert canon(flat.read_flat_csv(spark, str(tmp_path / "out")).collect()) == canon(df.collect())
