"""Properties that hold for any data: results do not depend on partitioning; subtotals add up."""

import pytest

from meridian.plans import accidents, climate, graph, mail

QUERIES = [
    climate.city_above_mean_counts_all_countries,
    climate.country_max_vs_global,
    accidents.accidents_per_state_city,
    graph.pagerank_step,
    graph.edge_cosine_similarity,
    mail.vocabulary_tfidf,
    mail.batch_tfidf_features,
    mail.multinomial_nb_incremental,
]


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_under_any_partitioning(spark, data_root, query):
    data_dir = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(query(spark, data_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(query(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_state_totals_are_sums_of_their_cities(spark, data_root):
    rows = accidents.accidents_per_state_city(spark, f"{data_root}/sf0.001").collect()
    cities, totals = {}, {}
    for r in rows:
        if r.is_total:
            totals[r.state] = r.n
        else:
            cities[r.state] = cities.get(r.state, 0) + r.n
    assert cities == totals
