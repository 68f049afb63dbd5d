"""Page ranks from the page-to-page navigation links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagekit.operators.graph import page_rank as rank_pages
from usagekit.session import shared_dir
from usagekit.sources.tables import read_table


def page_rank(spark: SparkSession, tables_dir: str, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Ranks of pages from the distinct page-to-page links (20 rounds by default)."""
    shared_dir(spark)
    links = read_table(spark, tables_dir, "page_links")
    return rank_pages(links, "src_page", "dst_page", iterations, damping)


def _page_rank_sql(rounds: int = 20, damping: float = 0.85) -> str:
    """PageRank unrolled into one CTE per round (DuckDB)."""
    parts = ["e AS (SELECT DISTINCT src_page AS src, dst_page AS dst FROM page_links)",
             "o AS (SELECT src, count(*) AS out FROM e GROUP BY src)",
             "v AS (SELECT src AS page FROM e UNION SELECT dst FROM e)",
             "r0 AS (SELECT page, 1.0 AS rank FROM v)"]
    for i in range(1, rounds + 1):
        parts.append(
            f"r{i} AS (SELECT v.page, {1 - damping} + {damping} * coalesce(s.s, 0) AS rank FROM v LEFT JOIN "
            f"(SELECT e.dst, sum(r.rank / o.out) AS s FROM e JOIN o USING (src) JOIN r{i - 1} r ON r.page = e.src "
            f"GROUP BY e.dst) s ON s.dst = v.page)")
    return "WITH " + ",\n".join(parts) + f"\nSELECT page, rank FROM r{rounds}"


# Reference SQL (DuckDB): PageRank after 20 rounds.
PAGE_RANK_SQL = _page_rank_sql()
