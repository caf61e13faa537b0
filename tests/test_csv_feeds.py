"""Typed import of made-up CSV files."""

import csv
import datetime as dt

import pytest

from laterisk.sources import csv_feeds, tables
from laterisk.sources.schemas import CITY_WEATHER, SHIPMENT_COLUMNS, SHIPMENTS

DAY, LOADED = dt.date(2024, 2, 29), dt.datetime(2024, 3, 31, 2, 30, 0, 123456)
TEXTS = [" a ", "", None, 'say "x", y', "back\\slash\\", "two\nlines", "cr\r\nlf", "Ọ̀yọ́ é", "\\N", '"', "null", ",", "#", "'", "x" * 5000]


def rows():
    found = [(f"SH{i}", t, t, "A", "B", DAY, DAY, None, i - 3, 0.1 * i, "C", "delivered", LOADED) for i, t in enumerate(TEXTS)]
    return [*found, found[0]]


def write(path, header, records):
    def value(v):
        if v is None:
            return ""
        text = v.isoformat(sep=" ") if isinstance(v, dt.datetime) else str(v)
        return '"' + text.replace('"', '""') + '"' if isinstance(v, str) else text

    lines = [",".join(header), *(",".join(map(value, r)) for r in records)]
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + "\n" for line in lines).encode())


@pytest.fixture
def feeds(tmp_path):
    order = [SHIPMENT_COLUMNS.index(c) for c in reversed(SHIPMENT_COLUMNS)]
    write(tmp_path / "s" / "a.csv", SHIPMENT_COLUMNS, rows())
    write(tmp_path / "s" / "b.csv", [*reversed(SHIPMENT_COLUMNS), "note"], [(*(r[i] for i in order), "n") for r in rows()])
    write(tmp_path / "w" / "a.csv", CITY_WEATHER.fieldNames(), [("A", DAY, 1.5, None, "N", 10, None, 0.0, 1e-7, "rain")])
    return tmp_path


def test_values_come_back_unchanged_from_any_column_order(spark, feeds):
    out = str(feeds / "out")
    csv_feeds.import_feeds(spark, str(feeds / "s"), str(feeds / "w"), out)
    found = tables.read_shipments(spark, out).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, 2 * rows()))
    assert tuple(tables.read_city_weather(spark, out).first()) == ("A", DAY, 1.5, None, "N", 10, None, 0.0, 1e-7, "rain")
    assert spark.read.parquet(f"{out}/set_aside/shipments").count() == 0


def test_records_that_do_not_fit_are_set_aside(spark, feeds):
    good = rows()[0]
    bad = {
        5: "2024-02-30", 7: "soon", 8: "12.5", 9: "NGN 5", 12: "2024-03-31"
    }
    records = [good, *(tuple(v if i == at else x for i, x in enumerate(good)) for at, v in bad.items()), good[:4], (*good, 1), good]
    write(feeds / "s" / "c.csv", SHIPMENT_COLUMNS, records)
    csv_feeds.import_csv(spark, str(feeds / "s" / "c.csv"), "shipments", str(feeds / "out"))
    assert tables.read_shipments(spark, str(feeds / "out")).count() == 2
    aside = [r.record for r in spark.read.parquet(str(feeds / "out" / "set_aside" / "shipments")).collect()]
    assert len(aside) == len(bad) + 2 and all(any(v in text for text in aside) for v in bad.values())
    assert any(next(csv.reader([text]))[:3] == ["SH0", " a ", " a "] for text in aside)


def test_a_missing_column_is_named(spark, feeds):
    write(feeds / "s" / "c.csv", SHIPMENT_COLUMNS[:-1], [rows()[0][:-1]])
    with pytest.raises(ValueError, match="c.csv lacks required columns: loaded_at"):
        csv_feeds.read_typed_csv(spark, str(feeds / "s"), SHIPMENTS)
