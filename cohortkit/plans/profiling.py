"""Column profiles, distributions, histograms, ranks and row numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import c, valid_number
from cohortkit.operators import binning, profile
from cohortkit.operators.primitives import average_rank as _average_rank
from cohortkit.operators.primitives import global_row_index as _global_row_index
from cohortkit.plans.reference_sql import BINS_CTE, bin_of, quantile_edges_cte
from cohortkit.sources.tables import preview_page as _preview_page
from cohortkit.sources.tables import read_table, schema_table


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of members.age, income, city, member_level."""
    members = read_table(spark, folder, "members")
    return profile.column_profile(members, ["age", "income", "city", "member_level"])


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the exposure table with approximate distinct counts."""
    exp = read_table(spark, folder, "coupon_exposures")
    return profile.column_profile(exp, ["member_id", "position_id", "label_value", "user_agent", "expose_id"],
                                  approx_distinct=True)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Members per preferred category (null is one value)."""
    return profile.value_counts(read_table(spark, folder, "members", ["category"]), "category")


VALUE_COUNTS_SQL = "SELECT category AS value, count(*) AS count FROM members GROUP BY 1"


def top_categories_with_others(spark: SparkSession, folder: str) -> DataFrame:
    """Top four cities by members plus an Others row."""
    return profile.top_categories(read_table(spark, folder, "members", ["city"]), "city", 5)


TOP_CATEGORIES_WITH_OTHERS_SQL = """
WITH cnt AS (SELECT city AS value, count(*) AS count FROM members WHERE city IS NOT NULL GROUP BY 1),
r AS (SELECT value, count, row_number() OVER (ORDER BY count DESC, value ASC) AS rank FROM cnt)
SELECT CAST(rank AS INTEGER) AS rank, value, count FROM r WHERE rank <= 4
UNION ALL
SELECT 5, 'Others', CAST(coalesce(sum(count), 0) AS BIGINT) FROM r WHERE rank > 4
"""


def equal_width_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Member income over 10 equal-width bins."""
    return profile.equal_width_distribution(read_table(spark, folder, "members", ["income"]), "income", 10)


EQUAL_WIDTH_DISTRIBUTION_SQL = """
WITH v AS (SELECT income AS x FROM members WHERE NOT isnan(income)),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT i AS bin, lo + (hi - lo) * i / 10.0 AS lower,
             CASE WHEN i = 9 THEN hi ELSE lo + (hi - lo) * (i + 1) / 10.0 END AS upper
      FROM s, range(10) t(i)),
a AS (SELECT b.bin, count(v.x) AS count FROM b LEFT JOIN v
        ON v.x >= b.lower AND (v.x < b.upper OR (b.bin = 9 AND v.x <= b.upper)) GROUP BY b.bin)
SELECT CAST(b.bin AS INTEGER) AS bin, b.lower, b.upper,
       printf('%.2f~%.2f', b.lower, b.upper) AS label, a.count
FROM b JOIN a USING (bin)
"""


def equal_freq_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Order amounts over decile bins."""
    return profile.equal_freq_distribution(read_table(spark, folder, "member_orders", ["amount"]), "amount", 10)


def numeric_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Order amounts over fitted equal-frequency bins (10, minimum share 0.05)."""
    orders = read_table(spark, folder, "member_orders", ["amount"])
    spec = binning.fit_equal_freq(orders, "amount", 10, 0.05)
    return profile.labelled_histogram(orders, "amount", spec.edges)


EQUAL_FREQ_DISTRIBUTION_SQL = (
    "WITH " + quantile_edges_cte("member_orders", "amount", 10, None) + ",\n" + BINS_CTE + ",\n"
    "r AS (SELECT " + bin_of("amount") + " AS bin FROM member_orders, e WHERE amount IS NOT NULL AND NOT isnan(amount)),\n"
    "c AS (SELECT bin, count(*) AS n FROM r GROUP BY bin)\n"
    "SELECT CAST(bins.bin AS INTEGER) AS bin, lower, upper, printf('%.2f~%.2f', lower, upper) AS label, "
    "coalesce(c.n, 0) AS count FROM bins LEFT JOIN c USING (bin)")

NUMERIC_HISTOGRAM_SQL = (
    "WITH " + quantile_edges_cte("member_orders", "amount", 10, 0.05) + ",\n" + BINS_CTE + ",\n"
    "r AS (SELECT " + bin_of("amount") + " AS bin FROM member_orders, e WHERE amount IS NOT NULL AND NOT isnan(amount)),\n"
    "c AS (SELECT bin, count(*) AS n FROM r GROUP BY bin)\n"
    "SELECT CAST(bins.bin AS INTEGER) AS bin_id, printf('[%.2f, %.2f)', lower, upper) AS label, "
    "coalesce(c.n, 0) AS count FROM bins LEFT JOIN c USING (bin)\n"
    "UNION ALL SELECT NULL, NULL, count(*) FROM member_orders WHERE amount IS NULL OR isnan(amount) HAVING count(*) > 0")


def custom_bin_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Order amounts over edges 0, 20, 40, 60, 100 widened to the data."""
    orders = read_table(spark, folder, "member_orders", ["amount"])
    return profile.custom_bin_histogram(orders, "amount", [0, 20, 40, 60, 100])


CUSTOM_BIN_HISTOGRAM_SQL = """
WITH v AS (SELECT amount AS x FROM member_orders WHERE NOT isnan(amount)),
s AS (SELECT min(x) AS mn, max(x) AS mx FROM v),
e0 AS (SELECT e FROM (VALUES (0.0), (20.0), (40.0), (60.0), (100.0)) t(e)
       UNION ALL SELECT mn FROM s WHERE mn < 0
       UNION ALL SELECT mx FROM s WHERE mx > 100),
e AS (SELECT e, row_number() OVER (ORDER BY e) - 1 AS i FROM e0),
b AS (SELECT a.i AS bin, a.e AS lower, b.e AS upper, (SELECT max(i) FROM e) - 1 AS last
      FROM e a JOIN e b ON b.i = a.i + 1)
SELECT CAST(b.bin AS INTEGER) AS bin, b.lower, b.upper, count(v.x) AS count
FROM b LEFT JOIN v ON v.x >= b.lower AND (v.x < b.upper OR (b.bin = b.last AND v.x <= b.upper))
GROUP BY 1, 2, 3
"""


def approx_equal_freq_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Decile edges of order amounts from approximate percentiles (rank error
    ≤ 0.001·N) with exact min and max, and exact counts for those edges."""
    orders = read_table(spark, folder, "member_orders", ["amount"])
    x = c("amount")
    vals = orders.where(valid_number(x))
    probs = [j / 10 for j in range(11)]
    r = vals.agg(F.percentile_approx(x, probs, 10000).alias("q"), F.min(x).alias("lo"),
                 F.max(x).alias("hi")).collect()[0]
    if r["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    q = list(r["q"])
    q[0], q[-1] = r["lo"], r["hi"]
    edges = profile.merged_edges(q)
    if len(edges) == 1:
        edges = [edges[0], edges[0]]
    return profile.binned_counts(vals, "amount", edges)


def average_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Average rank of every order amount."""
    orders = read_table(spark, folder, "member_orders", ["order_id", "amount"])
    return _average_rank(orders, "amount", "rank").select("order_id", "amount", "rank")


AVERAGE_RANK_SQL = """
WITH v AS (SELECT amount, count(*) AS c FROM member_orders WHERE NOT isnan(amount) GROUP BY 1),
r AS (SELECT amount, sum(c) OVER (ORDER BY amount ROWS UNBOUNDED PRECEDING) - c + (c + 1) / 2.0 AS rank FROM v)
SELECT o.order_id, o.amount, r.rank FROM member_orders o LEFT JOIN r ON o.amount = r.amount
"""


def global_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Exposures numbered 0..N−1 by (expose_ts, expose_id)."""
    exp = read_table(spark, folder, "coupon_exposures", ["expose_id", "member_id", "expose_ts", "dt"])
    out = _global_row_index(exp, ["expose_ts", "expose_id"], "row_index")
    return out.select("row_index", "expose_id", "member_id", "expose_ts", "dt")


GLOBAL_ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY expose_ts, expose_id) - 1 AS row_index, expose_id, member_id, expose_ts, dt
FROM coupon_exposures
"""


def schema_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Column list of the members table."""
    return schema_table(spark, read_table(spark, folder, "members"))


SCHEMA_LISTING_SQL = """
SELECT CAST(ordinal_position - 1 AS INTEGER) AS position, column_name AS name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
            WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'BOOLEAN' THEN 'boolean'
            ELSE lower(data_type) END AS type
FROM information_schema.columns WHERE table_name = 'members'
"""


def preview_page(spark: SparkSession, folder: str) -> DataFrame:
    """Page 3 (100 rows) of members by member_id."""
    return _preview_page(read_table(spark, folder, "members"), ["member_id"], page=3, size=100)


PREVIEW_PAGE_SQL = """
WITH r AS (SELECT row_number() OVER (ORDER BY member_id) AS row_number, * FROM members)
SELECT row_number, member_id, register_ts, coalesce(nickname, '') AS nickname, coalesce(gender, '') AS gender,
       CASE WHEN isnan(age) THEN NULL ELSE age END AS age, coalesce(age_range, '') AS age_range,
       coalesce(city, '') AS city, coalesce(category, '') AS category,
       coalesce(spending_level, '') AS spending_level, coalesce(member_level, '') AS member_level,
       CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
       CAST(ceil((SELECT count(*) FROM members) / 100.0) AS BIGINT) AS n_pages
FROM r WHERE row_number BETWEEN 201 AND 300
"""
