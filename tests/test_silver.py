import datetime as dt
import json

from innledger.plans import gold, silver

T = dt.datetime(2025, 1, 5, 4, 0)


def housing(spark, payloads, period=dt.date(2025, 1, 1)):
    rows = [(period, "u", "f.csv", p, "h", T) for p in payloads]
    return spark.createDataFrame(rows, "period_date date, source_url string, source_file string, raw_json string, "
                                       "record_hash string, ingested_at timestamp_ntz")


def test_housing_owner_spellings_and_capacities(spark):
    # made-up register payloads, one per spelling of the owner code
    payloads = [
        '{"Ettevõtte registrikood": "12345678", "Turismiobjekti nimi": "Villa", "Voodikohad": "12.0", "Tärnid": "x"}',
        '{"Reg nr": 12345678.0, "Turismiobjekti nimi": "Maja", "Voodikohad": NaN, "Tärnid": 3}',
        '{"Registrikood": null, "Turismiobjekti nimi": "Nimi", "Voodikohad": "-"}',
        '{"Registrikood": null, "Turismiobjekti nimi": null}',
    ]
    rows = silver.stg_housing_accommodation(housing(spark, payloads)).orderBy("name").collect()
    got = [(r["property_bk"], r["registry_code"], r["name"], r["beds_total"], r["stars"]) for r in rows]
    assert got == [("12345678", "12345678", "Maja", 0, 3), (None, None, "Nimi", 0, None),
                   ("12345678", "12345678", "Villa", 12, None)]
    assert rows[0]["reporting_quarter_sk"] == 20243


def test_features_split_and_dim_lowercases(spark):
    payloads = ['{"Ettevõtte registrikood": "1", "Turismiobjekti nimi": "A", '
                '"Omadused ja üldine varustus": "WiFi; saun,,", "Teemaviited": "wifi"}',
                '{"Reg nr": "2", "Turismiobjekti nimi": "B", "Omadused ja üldine varustus": "Grill"}']
    feats = silver.stg_housing_features(housing(spark, payloads))
    assert sorted(r["feature_name"] for r in feats.collect()) == ["WiFi", "saun", "wifi"]
    assert sorted(r["name"] for r in gold.dim_feature(feats).collect()) == ["saun", "wifi"]


def tax(spark, payload):
    return spark.createDataFrame([(dt.date(2025, 1, 1), "latest", "u", "f", payload, "h", T)],
                                 "period_quarter date, which string, source_url string, source_file string, "
                                 "raw_json string, record_hash string, ingested_at timestamp_ntz")


def test_tax_unpivot_types_and_county(spark):
    # made-up tax payload: bare NaN, a name containing NaN, negative tax, only the second quarter reported
    payload = ('{"Registry code": 65740478, "Year": 2024.0, "Name": "NaNa OÜ", "County": "Põlva ( Räpina vald )", '
               '"Turnover II qtr": 1000.005, "State taxes II qtr": -5, "Number of employees II qtr": 2.9, '
               '"Turnover I qtr": NaN}')
    rows = silver.stg_tax_company_quarter(tax(spark, payload), with_reported=True).orderBy("quarter").collect()
    assert [r["quarter"] for r in rows] == [1, 2, 3, 4]
    q2 = rows[1]
    assert (q2["registry_code"], q2["year"], str(q2["turnover_eur"]), str(q2["state_taxes_eur"]),
            q2["employees_cnt"]) == ("65740478", 2024, "1000.01", "-5.00", 2)
    assert (q2["county"], q2["municipality"], q2["company_name"]) == ("Põlva", "Räpina vald", "NaNa OÜ")
    assert [r["reported"] for r in rows] == [False, True, False, False]
    assert str(rows[0]["turnover_eur"]) == "0.00"
    assert rows[0]["quarter_start"] == dt.date(2024, 1, 1)


def test_company_latest_picks_newest_non_null(spark):
    t = spark.createDataFrame([("1", 2024, 1, "A", None, None, None, T), ("1", 2024, 2, None, "act", None, None, T)],
                              "registry_code string, year int, quarter int, company_name string, activity string, "
                              "municipality string, county string, ingested_at timestamp_ntz")
    h = spark.createDataFrame([("1", dt.date(2025, 1, 1), T, "w", None, None, None)],
                              "property_bk string, period_date date, ingested_at timestamp_ntz, company_website string, "
                              "company_email string, company_phone string, company_address string")
    row = silver.stg_company_latest(t, h).first()
    assert (row["name"], row["activity"], row["website"], row["email"]) == ("A", "act", "w", "")


def test_payload_json_spelling_of_numbers(spark):
    payload = json.dumps({"Registry code": "17319131", "Year": 2025, "Turnover I qtr": 12345678901.25})
    row = silver.stg_tax_company_quarter(tax(spark, payload)).where("quarter = 1").first()
    assert str(row["turnover_eur"]) == "12345678901.25"
