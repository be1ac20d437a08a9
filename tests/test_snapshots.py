import datetime as dt
import os

import pytest

from innledger.plans import silver, snapshots
from innledger.sources.tables import read_source

R = dt.datetime(2026, 1, 1)
COMPANY = snapshots.COMPANY_TRACKED
PROPERTY = snapshots.PROPERTY_TRACKED


def _merge_by_hand(stored, source, key, tracked, match=lambda k: k):
    """The merge rule written out row by row (no Spark)."""
    out, kept_keys = [], set()
    for row in stored:
        k = row[key]
        if row["valid_to"] is not None or k is None:
            out.append(row)
            continue
        src = source.get(match(k))
        if src is not None and all(src[c] == row[c] for c in tracked):
            out.append(row)
            kept_keys.add(match(k))
        else:
            out.append(dict(row, valid_to=R))
    for mk, src in source.items():
        if mk not in kept_keys:
            out.append(dict(src, valid_from=R, valid_to=None))
    return out


def _proj(rows, cols):
    return sorted((tuple(r[c] for c in cols) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_company_snapshot_matches_hand_merge(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    history = read_source(spark, d, "company_history")
    current = silver.stg_company_latest(silver.stg_tax_company_quarter(read_source(spark, d, "tax_raw")),
                                        silver.stg_housing_accommodation(read_source(spark, d, "housing_raw")))
    got = snapshots.company_snapshot(history, current, R).collect()
    source = {r["registry_code"]: r.asDict() for r in current.collect()}
    expected = _merge_by_hand([r.asDict() for r in history.collect()], source, "registry_code", COMPANY)
    cols = ["registry_code", *COMPANY, "valid_from", "valid_to"]
    assert _proj([r.asDict() for r in got], cols) == _proj(expected, cols)
    assert len({r["scd_id"] for r in got if r["valid_from"] == R}) == sum(1 for r in got if r["valid_from"] == R)


def _newest(rows):
    def order(r):
        return (r["ingested_at"], r["period_date"], *[(v is not None, v) for v in (r[c] for c in PROPERTY)])
    best = {}
    for r in rows:
        k = r["_key"].lower()
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return best


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_accommodation_snapshot_matches_hand_merge(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    history = read_source(spark, d, "property_history")
    housing = silver.stg_housing_accommodation(read_source(spark, d, "housing_raw"))
    got = snapshots.accommodation_snapshot(history, housing, R).collect()
    rows = []
    for r in housing.where("property_bk IS NOT NULL").collect():
        x = r.asDict()
        x["seasonal_flag"] = x["seasonal_flag_raw"]
        x["_key"] = x["property_bk"] + "|" + (x["name"] or "")
        rows.append(x)
    source = {k: dict({c: r[c] for c in PROPERTY}, accommodation_bk=r["_key"], property_bk=r["property_bk"])
              for k, r in _newest(rows).items()}
    stored = {tuple(sorted(r.asDict().items())): r.asDict() for r in history.collect()}
    expected = _merge_by_hand(list(stored.values()), source, "accommodation_bk", PROPERTY, match=str.lower)
    cols = ["accommodation_bk", "property_bk", *PROPERTY, "valid_from", "valid_to"]
    assert _proj([r.asDict() for r in got], cols) == _proj(expected, cols)


def test_company_replay_equals_merging_each_period(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    tax_raw = read_source(spark, d, "tax_raw")
    housing_raw = read_source(spark, d, "housing_raw")
    replayed = snapshots.replay_company_history(tax_raw, housing_raw).collect()
    periods = sorted(r[0] for r in tax_raw.select("period_quarter").distinct().collect())
    schema = ", ".join(f"{c} string" for c in ["scd_id", "registry_code", *COMPANY]) + \
        ", valid_from timestamp_ntz, valid_to timestamp_ntz"
    history = spark.createDataFrame([], schema)
    for p in periods:
        end = dt.date(p.year + (p.month + 2) // 12, (p.month + 2) % 12 + 1, 1)
        tax = silver.stg_tax_company_quarter(tax_raw.where(tax_raw.period_quarter == p))
        housing = silver.stg_housing_accommodation(
            housing_raw.where((housing_raw.period_date >= p) & (housing_raw.period_date < end)))
        current = silver.stg_company_latest(tax, housing)
        run = dt.datetime(end.year, end.month, 1)
        history = spark.createDataFrame(snapshots.company_snapshot(history, current, run).collect(), schema)
    cols = ["registry_code", *COMPANY, "valid_from", "valid_to"]
    assert _proj([r.asDict() for r in replayed], cols) == _proj([r.asDict() for r in history.collect()], cols)
