import pytest
from pyspark.sql import functions as F

from meridian.operators import climate as C
from meridian.plans import climate as P
from meridian.plans import climate_sql as S
from tests.oracle import assert_same, read_parts

CASES = [
    (P.clean_city_readings, S.CLEAN_CITY_READINGS),
    (P.clean_global_readings, S.CLEAN_GLOBAL_READINGS),
    (P.city_mean_temperature, S.CITY_MEAN_TEMPERATURE),
    (P.country_monthly_max, S.COUNTRY_MONTHLY_MAX),
    (P.readings_above_city_mean, S.READINGS_ABOVE_CITY_MEAN),
    (P.city_above_mean_counts, S.CITY_ABOVE_MEAN_COUNTS_BUSIEST_COUNTRY),
    (P.city_above_mean_counts_all_countries, S.CITY_ABOVE_MEAN_COUNTS_ALL_COUNTRIES),
    (P.country_max_vs_global, S.COUNTRY_MAX_VS_GLOBAL),
    (P.country_above_global_counts, S.COUNTRY_ABOVE_GLOBAL_COUNTS),
    (P.country_warming_trend, S.COUNTRY_WARMING_TREND),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_check_sql(spark, data_root, sf, query, sql):
    data_dir = f"{data_root}/{sf}"
    assert_same(query(spark, data_dir), data_dir, sql)


def _frames(spark):
    # Small hand-made readings: ties, a missing value, junk text and a row without a city.
    readings = spark.createDataFrame([
        ("2000-01-01", "10", "A", "X"), ("2000-02-01", "20", "A", "X"), ("2000-03-01", "30", "A", "X"),
        ("2000-01-01", "5", "B", "X"), ("2000-02-01", "5", "B", "X"), ("2000-03-01", None, "B", "X"),
        ("2000-01-01", "40", None, "X"), ("2000-01-01", "50", "A", "Y"), ("2000-02-01", "abc", "A", "Y"),
        ("2000-04-01", " 12.5\t", "C", "X"), ("2000-05-01", "NaN", "C", "X"), ("2000-06-01", "1.5f", "C", "X"),
    ], "dt string, AverageTemperature string, City string, Country string")
    baseline = spark.createDataFrame([("2000-01-01", "10"), ("2000-02-01", "15"), ("2000-03-01", None)],
                                     "dt string, LandAverageTemperature string")
    return readings, baseline


def test_hand_made_cases(spark):
    readings, baseline = _frames(spark)
    clean = C.clean_city_readings(readings)
    assert clean.count() == 7
    counts = {r.City: r.n for r in C.count_above_mean(C.filter_country(clean, "X"), ["City"]).collect()}
    assert counts == {"A": 1}
    by_country = {r.Country: r.n for r in
                  C.count_above_baseline(C.country_monthly_max(clean), C.clean_global_readings(baseline)).collect()}
    assert by_country == {"X": 1, "Y": 1}
    reasons = sorted(r.reason for r in C.quarantined_city_readings(readings).collect())
    assert reasons == ["AverageTemperature missing", "AverageTemperature not a number",
                       "AverageTemperature not a number", "AverageTemperature not a number", "missing City"]


def test_report_is_sorted_by_code_point(spark, scratch):
    readings = spark.createDataFrame([
        ("2000-01-01", "1", "Lübeck", "G"), ("2000-02-01", "3", "Lübeck", "G"),
        ("2000-01-01", "1", "Ludwigshafen", "G"), ("2000-02-01", "3", "Ludwigshafen", "G"),
    ], "dt string, AverageTemperature string, City string, Country string")
    path = f"{scratch}/readings.parquet"
    readings.write.parquet(path)
    P.run_city_report(spark, path, "G", f"{scratch}/out")
    lines = read_parts(f"{scratch}/out/report")
    assert lines == ["Ludwigshafen\t1", "Lübeck\t1"]


def test_country_report_job(spark, scratch):
    readings, baseline = _frames(spark)
    readings.write.option("header", True).csv(f"{scratch}/city_csv")
    baseline.write.parquet(f"{scratch}/global.parquet")
    P.run_country_report(spark, f"{scratch}/city_csv", f"{scratch}/global.parquet", f"{scratch}/out")
    assert read_parts(f"{scratch}/out/report") == ["X\t1", "Y\t1"]
    assert spark.read.parquet(f"{scratch}/out/repeated_months").count() == 0
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 5


def _monthly(spark, value, years=range(1990, 2011)):
    rows = [(f"{y}-{m:02}-01", float(value(city, y, m)), city, "X") for city in ("a", "b") for y in years for m in range(1, 13)]
    return C.dated_readings(spark.createDataFrame(rows, "dt string, AverageTemperature float, City string, Country string"))


def test_trend_ignores_seasons_and_levels(spark):
    steady = _monthly(spark, lambda city, y, m: 0.1 * (y - 1990) + 5 * m + 20 * (city == "a"))
    trend = lambda rows: C.warming_trends(rows).first().trend
    assert trend(steady) == pytest.approx(1, abs=1e-5)
    assert trend(steady.where("city = 'a' or year > 2000")) == pytest.approx(1, abs=1e-5)
    assert trend(steady.where("year = 2000")) is None


def test_forecast_comes_from_earlier_readings(spark, data_root):
    rows = _monthly(spark, lambda city, y, m: m + (y >= 2001) + (100 * (y == 2010)))
    found = {(r.City, r.month): (r.actual, r.forecast) for r in C.forecast_last_year(rows).collect()}
    assert len(found) == 24 and found["a", "2010-03"][0] == 104
    assert all(int(month[5:]) + 0.45 < forecast < int(month[5:]) + 1 for (_, month), (_, forecast) in found.items())
    changed = C.forecast_last_year(_monthly(spark, lambda city, y, m: m + (y >= 2001) - (50 * (y == 2010)))).collect()
    assert {(r.City, r.month): r.forecast for r in changed} == {key: forecast for key, (_, forecast) in found.items()}
    dated = C.dated_readings(P.clean_city_readings(spark, f"{data_root}/sf0.1"))
    last = dated.agg(F.max(F.col("year") * 12 + F.col("month"))).first()[0]
    means = dated.where(F.col("year") * 12 + F.col("month") <= last - 12).groupBy("Country", "City", "month").agg(F.avg("value").alias("mean"))
    error = C.forecast_last_year(dated).withColumn("m", F.substring("month", 6, 2).cast("int")).join(
        means.withColumnRenamed("month", "m"), ["Country", "City", "m"]).agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))), F.avg(F.abs(F.col("mean") - F.col("actual")))).first()
    assert error[0] <= error[1]
