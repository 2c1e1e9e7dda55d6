"""Execution-rate queries over the ledger: the execution table, rankings, peers and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orcaspark.config import DEFAULT_ANALYSIS
from orcaspark.operators import execution as ex
from orcaspark.operators import peers as pe
from orcaspark.operators import review as rv
from orcaspark.operators import similar as si
from orcaspark.operators import span_medians as sm
from orcaspark.operators import subfunctions as sf
from orcaspark.operators import totals as to
from orcaspark.session import scratch_path
from orcaspark.sources.tables import read_ledger


def _execution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.function_execution(read_ledger(spark, tables_dir), DEFAULT_ANALYSIS)


def function_execution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, entity and function: committed and paid side by side, rate, unpaid, per-capita."""
    return _execution(spark, tables_dir)


def entity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities of the reference year by the share of committed money they paid, highest first."""
    return ex.entity_ranking(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def function_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Functions of the reference year by execution rate, lowest first."""
    return ex.function_ranking(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def priority_function_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health and education execution across the complete years, all entities pooled."""
    return ex.priority_function_trend(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def overpayment_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Execution rows paying more than committed, listed for review."""
    return ex.overpayment_review(_execution(spark, tables_dir))


def entity_ranking_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity ranking within every year, partial year included."""
    return ex.entity_ranking_all_years(_execution(spark, tables_dir))


def execution_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities pooled by state and year."""
    return ex.execution_by_state(_execution(spark, tables_dir))


def top_bottom_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten highest and ten lowest entity rates of the reference year."""
    return ex.top_bottom_entities(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def lowest_rate_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten functions with the lowest rate in the reference year."""
    return ex.lowest_rate_functions(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def ranking_reference_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and median entity rate of the reference year, for the ranking chart."""
    return ex.ranking_reference_line(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def execution_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, complete years, and entities and functions of the reference year."""
    return ex.execution_overview(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def peer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peer medians and means per year and function, focus excluded."""
    return pe.peer_stats(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def approx_peer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate peer medians within a stated rank error."""
    return pe.approx_peer_stats(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def focus_vs_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The focus entity against its peer medians in the priority functions."""
    return pe.focus_vs_peers(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def focus_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The focus entity's ranks in the priority functions of the reference year."""
    return pe.focus_positions(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def focus_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The focus entity across every function it reports in the reference year."""
    return pe.focus_scorecard(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def function_rank_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entity ranked within every function and year."""
    return pe.function_rank_table(_execution(spark, tables_dir))


def peer_comparison_all_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entity against the median of all others, per function and complete year."""
    return pe.peer_comparison_all_entities(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def subfunction_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The focus entity's paid health and education split into subfunction shares."""
    ledger = read_ledger(spark, tables_dir)
    return sf.subfunction_share(ledger, ex.function_execution(ledger, DEFAULT_ANALYSIS), DEFAULT_ANALYSIS)


def top_subfunction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The focus entity's largest paid subfunction per priority function."""
    ledger = read_ledger(spark, tables_dir)
    return sf.top_subfunction(ledger, ex.function_execution(ledger, DEFAULT_ANALYSIS), DEFAULT_ANALYSIS)


def subfunction_share_all_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subfunction shares of paid spending for every entity, function and year."""
    ledger = read_ledger(spark, tables_dir)
    return sf.subfunction_share_all_entities(ledger, ex.function_execution(ledger, DEFAULT_ANALYSIS), DEFAULT_ANALYSIS)


def liquidation_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed, liquidated, paid and carried-over money per year, entity and function."""
    return ex.liquidation_funnel(read_ledger(spark, tables_dir), DEFAULT_ANALYSIS)


def execution_rate_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's rate per function code against its own previous year."""
    return ex.execution_rate_change(_execution(spark, tables_dir))


def stage_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stages each entity reports per function code and year, and how many are missing."""
    return ex.stage_coverage(read_ledger(spark, tables_dir), DEFAULT_ANALYSIS)


# Years laid side by side in the rate history: the complete years and the partial one after.
def money_left_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Function-level money by year and by why the execution table leaves it out."""
    return rv.money_left_out(read_ledger(spark, tables_dir), DEFAULT_ANALYSIS)


def unusual_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities whose paid money per inhabitant in a function is far from what others pay that year."""
    return rv.unusual_spending(_execution(spark, tables_dir))


def similar_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each entity the ten others that divide their paid money most alike among functions."""
    return si.similar_entities(si.spending_mixes(_execution(spark, tables_dir), DEFAULT_ANALYSIS))


HISTORY_YEARS = (*DEFAULT_ANALYSIS.complete_years, DEFAULT_ANALYSIS.complete_years[-1] + 1)


def entity_function_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's rate per function code across the years, one column per year."""
    return ex.entity_function_history(_execution(spark, tables_dir), HISTORY_YEARS)


def totals_at_every_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed and paid money by year, state, function and all their combinations, down to one total."""
    return to.totals_at_every_level(read_ledger(spark, tables_dir), DEFAULT_ANALYSIS)


def rate_change_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each function added to the yearly change of the overall rate: by its own rate, and by its weight."""
    return to.rate_change_causes(_execution(spark, tables_dir), DEFAULT_ANALYSIS)


def balanced_subfunctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid subfunction money that adds up to the function rows and to the state's share per account."""
    return to.balanced_subfunctions(read_ledger(spark, tables_dir), DEFAULT_ANALYSIS)


def peer_medians_any_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peer medians for every span of years, answered from one stored summary per year and function."""
    summaries = scratch_path(spark, "peer-summaries")
    sm.write_summaries(_execution(spark, tables_dir), summaries, DEFAULT_ANALYSIS)
    return sm.medians_of_spans(spark, summaries)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

EXECUTION_CTE = """
function_execution AS (
  SELECT fiscal_year, institution,
         regexp_replace(institution, '^Prefeitura Municipal d[eoa] ', '') AS entity_name,
         entity_id, state, population, function_code, function_name, committed, paid,
         CASE WHEN committed > 0 THEN paid::DOUBLE / committed::DOUBLE END AS rate,
         CASE WHEN committed > 0 THEN paid::DOUBLE / committed::DOUBLE * 100 END AS rate_pct,
         CAST(committed - paid AS DECIMAL(29,2)) AS unpaid,
         CASE WHEN population <> 0 THEN paid::DOUBLE / population::DOUBLE END AS paid_per_capita,
         fiscal_year NOT IN (2019, 2020, 2021, 2022, 2023, 2024) AS is_partial_year
  FROM (
    SELECT fiscal_year, institution, entity_id, state, population, function_code, function_name,
           CAST(COALESCE(SUM(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END), 0) AS DECIMAL(28,2)) AS committed,
           CAST(COALESCE(SUM(CASE WHEN stage = 'Despesas Pagas' THEN amount END), 0) AS DECIMAL(28,2)) AS paid
    FROM ledger
    WHERE account_type = 'função' AND stage IN ('Despesas Empenhadas', 'Despesas Pagas')
      AND fiscal_year IS NOT NULL AND institution IS NOT NULL AND entity_id IS NOT NULL
      AND state IS NOT NULL AND population IS NOT NULL AND function_code IS NOT NULL
      AND function_name IS NOT NULL
    GROUP BY fiscal_year, institution, entity_id, state, population, function_code, function_name
  ) s
)"""

FUNCTION_EXECUTION_SQL = f"WITH {EXECUTION_CTE} SELECT * FROM function_execution"

ENTITY_RATES_CTE = """
entity_rates AS (
  SELECT entity_name, state, entity_id, population, committed, paid,
         CASE WHEN committed <> 0 THEN paid::DOUBLE / committed::DOUBLE END AS rate,
         CASE WHEN committed <> 0 THEN paid::DOUBLE / committed::DOUBLE * 100 END AS rate_pct,
         CASE WHEN population <> 0 THEN paid::DOUBLE / population::DOUBLE END AS paid_per_capita
  FROM (
    SELECT entity_name, state, entity_id, MIN(population) AS population,
           CAST(SUM(committed) AS DECIMAL(28,2)) AS committed, CAST(SUM(paid) AS DECIMAL(28,2)) AS paid
    FROM function_execution WHERE fiscal_year = 2024
    GROUP BY entity_name, state, entity_id
  ) g
)"""

ENTITY_RANKING_SQL = f"""
WITH {EXECUTION_CTE}, {ENTITY_RATES_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rate DESC NULLS LAST, entity_id, entity_name, state) AS INTEGER) AS rate_rank,
       entity_name, state, entity_id, population, committed, paid, rate, rate_pct, paid_per_capita
FROM entity_rates"""

ENTITY_RANKING_ALL_YEARS_SQL = f"""
WITH {EXECUTION_CTE},
pooled AS (
  SELECT fiscal_year, entity_name, state, entity_id, MIN(population) AS population,
         CAST(SUM(committed) AS DECIMAL(28,2)) AS committed, CAST(SUM(paid) AS DECIMAL(28,2)) AS paid
  FROM function_execution GROUP BY fiscal_year, entity_name, state, entity_id
)
SELECT fiscal_year,
       CAST(ROW_NUMBER() OVER (PARTITION BY fiscal_year
            ORDER BY CASE WHEN committed <> 0 THEN paid::DOUBLE / committed::DOUBLE END DESC NULLS LAST,
                     entity_id, entity_name, state) AS INTEGER) AS rate_rank,
       entity_name, state, entity_id, population, committed, paid,
       CASE WHEN committed <> 0 THEN paid::DOUBLE / committed::DOUBLE END AS rate,
       CASE WHEN committed <> 0 THEN paid::DOUBLE / committed::DOUBLE * 100 END AS rate_pct,
       CASE WHEN population <> 0 THEN paid::DOUBLE / population::DOUBLE END AS paid_per_capita
FROM pooled"""


def _pooled_over_entities_sql(where: str, group_cols: str) -> str:
    return f"""
WITH {EXECUTION_CTE},
per_entity AS (
  SELECT {group_cols}, entity_id, MIN(population) AS population,
         SUM(committed) AS committed, SUM(paid) AS paid
  FROM function_execution WHERE {where}
  GROUP BY {group_cols}, entity_id
),
pooled AS (
  SELECT {group_cols}, COUNT(*) AS entities, SUM(population)::BIGINT AS population_base,
         CAST(SUM(committed) AS DECIMAL(28,2)) AS committed, CAST(SUM(paid) AS DECIMAL(28,2)) AS paid
  FROM per_entity GROUP BY {group_cols}
)
SELECT {group_cols}, entities, population_base, committed, paid,
       CASE WHEN committed <> 0 THEN paid::DOUBLE / committed::DOUBLE END AS rate,
       CASE WHEN committed <> 0 THEN paid::DOUBLE / committed::DOUBLE * 100 END AS rate_pct,
       CASE WHEN population_base <> 0 THEN paid::DOUBLE / population_base::DOUBLE END AS paid_per_capita
FROM pooled"""


FUNCTION_POOLED_SQL = _pooled_over_entities_sql("fiscal_year = 2024", "function_code, function_name")

FUNCTION_RANKING_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rate ASC NULLS LAST, function_code ASC NULLS LAST,
                                function_name ASC NULLS LAST) AS INTEGER) AS lowest_rate_rank,
       function_code, function_name, entities, population_base, committed, paid, rate, rate_pct, paid_per_capita
FROM ({FUNCTION_POOLED_SQL}) f"""

PRIORITY_FUNCTION_TREND_SQL = _pooled_over_entities_sql(
    "fiscal_year BETWEEN 2019 AND 2024 AND function_name IN ('Saúde', 'Educação')", "fiscal_year, function_name"
)

EXECUTION_BY_STATE_SQL = _pooled_over_entities_sql("TRUE", "fiscal_year, state")

OVERPAYMENT_REVIEW_SQL = f"""
WITH {EXECUTION_CTE}
SELECT fiscal_year, entity_id, entity_name, state, institution, population, function_code, function_name,
       committed, paid, CAST(paid - committed AS DECIMAL(29,2)) AS excess, rate_pct
FROM function_execution WHERE paid > committed"""

TOP_BOTTOM_ENTITIES_SQL = f"""
WITH {EXECUTION_CTE}, {ENTITY_RATES_CTE},
rated AS (SELECT * FROM entity_rates WHERE rate IS NOT NULL),
top AS (SELECT 'maiores' AS side,
               CAST(ROW_NUMBER() OVER (ORDER BY rate DESC, entity_id, entity_name, state) AS INTEGER) AS position,
               entity_id, entity_name, state, rate, rate_pct FROM rated),
bottom AS (SELECT 'menores' AS side,
                  CAST(ROW_NUMBER() OVER (ORDER BY rate ASC, entity_id, entity_name, state) AS INTEGER) AS position,
                  entity_id, entity_name, state, rate, rate_pct FROM rated)
SELECT * FROM top WHERE position <= 10
UNION ALL
SELECT * FROM bottom WHERE position <= 10"""

LOWEST_RATE_FUNCTIONS_SQL = f"""
SELECT lowest_rate_rank, function_code, function_name, entities, rate, rate_pct
FROM ({FUNCTION_RANKING_SQL}) r
WHERE lowest_rate_rank <= 10 AND rate IS NOT NULL"""

RANKING_REFERENCE_LINE_SQL = f"""
WITH {EXECUTION_CTE}, {ENTITY_RATES_CTE}
SELECT MIN(rate_pct) AS min_rate_pct, MEDIAN(rate_pct)::DOUBLE AS median_rate_pct FROM entity_rates"""

EXECUTION_OVERVIEW_SQL = f"""
WITH {EXECUTION_CTE}
SELECT 'linhas_execucao' AS metric, COUNT(*)::BIGINT AS value FROM function_execution
UNION ALL SELECT 'anos_completos', 6
UNION ALL SELECT 'entidades_ano_referencia', COUNT(DISTINCT entity_id) FROM function_execution WHERE fiscal_year = 2024
UNION ALL SELECT 'funcoes_ano_referencia', COUNT(DISTINCT function_code) FROM function_execution WHERE fiscal_year = 2024"""

PEER_STATS_SQL = f"""
WITH {EXECUTION_CTE}
SELECT fiscal_year, function_name, COUNT(*) AS peers,
       MEDIAN(rate)::DOUBLE AS median_rate, AVG(rate) AS mean_rate,
       MEDIAN(paid_per_capita)::DOUBLE AS median_per_capita, AVG(paid_per_capita) AS mean_per_capita
FROM function_execution WHERE entity_id <> '7000001'
GROUP BY fiscal_year, function_name"""

FOCUS_VS_PEERS_SQL = f"""
WITH {EXECUTION_CTE},
peers AS (
  SELECT fiscal_year, function_name, MEDIAN(rate)::DOUBLE AS median_rate,
         MEDIAN(paid_per_capita)::DOUBLE AS median_per_capita
  FROM function_execution WHERE entity_id <> '7000001' GROUP BY fiscal_year, function_name
)
SELECT f.fiscal_year, f.entity_name, f.state, f.function_name, f.committed, f.paid, f.rate_pct,
       p.median_rate * 100 AS peer_median_rate_pct, (f.rate - p.median_rate) * 100 AS rate_gap_points,
       f.paid_per_capita, p.median_per_capita AS peer_median_per_capita,
       f.paid_per_capita - p.median_per_capita AS per_capita_gap
FROM function_execution f
LEFT JOIN peers p ON p.fiscal_year = f.fiscal_year AND p.function_name = f.function_name
WHERE f.entity_id = '7000001' AND f.fiscal_year BETWEEN 2019 AND 2024
  AND f.function_name IN ('Saúde', 'Educação')"""

FOCUS_RANKS_CTE = """
year_rows AS (SELECT * FROM function_execution WHERE fiscal_year = 2024),
counts AS (SELECT function_name, COUNT(DISTINCT entity_id) AS entities FROM year_rows GROUP BY function_name),
ranked AS (
  SELECT y.*,
         CASE WHEN rate IS NOT NULL THEN CAST(RANK() OVER (PARTITION BY y.function_name ORDER BY rate DESC NULLS LAST) AS INTEGER) END AS rate_rank,
         CASE WHEN paid_per_capita IS NOT NULL THEN CAST(RANK() OVER (PARTITION BY y.function_name ORDER BY paid_per_capita DESC NULLS LAST) AS INTEGER) END AS per_capita_rank,
         c.entities
  FROM year_rows y JOIN counts c ON c.function_name = y.function_name
)"""

FOCUS_POSITIONS_SQL = f"""
WITH {EXECUTION_CTE}, {FOCUS_RANKS_CTE}
SELECT fiscal_year, entity_name, function_name, rate_pct, rate_rank, paid_per_capita, per_capita_rank, entities
FROM ranked WHERE entity_id = '7000001' AND function_name IN ('Saúde', 'Educação')"""

FOCUS_SCORECARD_SQL = f"""
WITH {EXECUTION_CTE}, {FOCUS_RANKS_CTE}
SELECT fiscal_year, entity_name, state, entity_id, function_code, function_name, committed, paid, rate_pct,
       rate_rank, paid_per_capita, per_capita_rank, entities
FROM ranked WHERE entity_id = '7000001'"""

FUNCTION_RANK_TABLE_SQL = f"""
WITH {EXECUTION_CTE},
counts AS (SELECT fiscal_year, function_name, COUNT(DISTINCT entity_id) AS entities
           FROM function_execution GROUP BY fiscal_year, function_name)
SELECT e.fiscal_year, e.institution, e.entity_id, e.state, e.population, e.function_code, e.function_name,
       e.rate, e.paid_per_capita,
       CASE WHEN e.rate IS NOT NULL THEN CAST(RANK() OVER (PARTITION BY e.fiscal_year, e.function_name ORDER BY e.rate DESC NULLS LAST) AS INTEGER) END AS rate_rank,
       CASE WHEN e.paid_per_capita IS NOT NULL THEN CAST(RANK() OVER (PARTITION BY e.fiscal_year, e.function_name ORDER BY e.paid_per_capita DESC NULLS LAST) AS INTEGER) END AS per_capita_rank,
       c.entities
FROM function_execution e JOIN counts c ON c.fiscal_year = e.fiscal_year AND c.function_name = e.function_name"""

PEER_COMPARISON_ALL_ENTITIES_SQL = f"""
WITH {EXECUTION_CTE},
scope AS (SELECT * FROM function_execution WHERE fiscal_year BETWEEN 2019 AND 2024),
meds AS (
  SELECT s.fiscal_year, s.function_name, s.entity_id,
         (SELECT MEDIAN(p.rate)::DOUBLE FROM scope p WHERE p.fiscal_year = s.fiscal_year
             AND p.function_name = s.function_name AND p.entity_id <> s.entity_id) AS peer_median_rate,
         (SELECT MEDIAN(p.paid_per_capita)::DOUBLE FROM scope p WHERE p.fiscal_year = s.fiscal_year
             AND p.function_name = s.function_name AND p.entity_id <> s.entity_id) AS peer_median_per_capita
  FROM (SELECT DISTINCT fiscal_year, function_name, entity_id FROM scope) s
)
SELECT e.fiscal_year, e.institution, e.entity_id, e.state, e.population, e.function_code, e.function_name,
       e.rate, m.peer_median_rate, (e.rate - m.peer_median_rate) * 100 AS rate_gap_points,
       e.paid_per_capita, m.peer_median_per_capita, e.paid_per_capita - m.peer_median_per_capita AS per_capita_gap
FROM scope e JOIN meds m ON m.fiscal_year = e.fiscal_year AND m.function_name = e.function_name
                        AND m.entity_id = e.entity_id"""

SUBFUNCTION_SHARE_ALL_ENTITIES_SQL = f"""
WITH {EXECUTION_CTE},
children AS (
  SELECT fiscal_year, entity_id, function_code, function_name, account_type, account_code, account_name,
         CAST(SUM(amount) AS DECIMAL(28,2)) AS paid
  FROM ledger
  WHERE stage = 'Despesas Pagas' AND account_type IN ('subfunção', 'demais_subfunções')
  GROUP BY fiscal_year, entity_id, function_code, function_name, account_type, account_code, account_name
),
parents AS (
  SELECT fiscal_year, entity_id, function_code, function_name, CAST(SUM(paid) AS DECIMAL(28,2)) AS function_paid
  FROM function_execution GROUP BY fiscal_year, entity_id, function_code, function_name
)
SELECT c.fiscal_year, c.entity_id, c.function_code, c.function_name, c.account_type, c.account_code,
       c.account_name, c.paid, p.function_paid,
       CASE WHEN p.function_paid <> 0 THEN c.paid::DOUBLE / p.function_paid::DOUBLE * 100 END AS share_pct
FROM children c
LEFT JOIN parents p ON p.fiscal_year = c.fiscal_year AND p.entity_id = c.entity_id
                   AND p.function_code = c.function_code AND p.function_name = c.function_name"""

SUBFUNCTION_SHARE_SQL = f"""
WITH {EXECUTION_CTE},
children AS (
  SELECT function_code, function_name, account_type, account_code, account_name,
         CAST(SUM(amount) AS DECIMAL(28,2)) AS paid
  FROM ledger
  WHERE entity_id = '7000001' AND fiscal_year = 2024 AND stage = 'Despesas Pagas'
    AND account_type IN ('subfunção', 'demais_subfunções') AND function_name IN ('Saúde', 'Educação')
  GROUP BY function_code, function_name, account_type, account_code, account_name
),
parents AS (
  SELECT function_code, function_name, CAST(SUM(paid) AS DECIMAL(28,2)) AS function_paid
  FROM function_execution WHERE entity_id = '7000001' AND fiscal_year = 2024
  GROUP BY function_code, function_name
)
SELECT c.function_code, c.function_name, c.account_type, c.account_code, c.account_name, c.paid,
       p.function_paid,
       CASE WHEN p.function_paid <> 0 THEN c.paid::DOUBLE / p.function_paid::DOUBLE * 100 END AS share_pct
FROM children c
LEFT JOIN parents p ON p.function_code IS NOT DISTINCT FROM c.function_code
                   AND p.function_name IS NOT DISTINCT FROM c.function_name"""

TOP_SUBFUNCTION_SQL = f"""
SELECT function_code, function_name, account_type, account_code, account_name, paid, share_pct
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY function_code, function_name
                               ORDER BY paid DESC, account_code ASC NULLS LAST, account_name ASC NULLS LAST) AS rn
  FROM ({SUBFUNCTION_SHARE_SQL}) s
) t WHERE rn = 1"""

LIQUIDATION_FUNNEL_SQL = """
WITH s AS (
  SELECT fiscal_year, institution, entity_id, state, population, function_code, function_name,
         CAST(COALESCE(SUM(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END), 0) AS DECIMAL(28,2)) AS committed,
         CAST(COALESCE(SUM(CASE WHEN stage = 'Despesas Liquidadas' THEN amount END), 0) AS DECIMAL(28,2)) AS liquidated,
         CAST(COALESCE(SUM(CASE WHEN stage = 'Despesas Pagas' THEN amount END), 0) AS DECIMAL(28,2)) AS paid,
         CAST(COALESCE(SUM(CASE WHEN stage = 'Inscrição de Restos a Pagar Não Processados' THEN amount END), 0) AS DECIMAL(28,2)) AS unprocessed_payables
  FROM ledger
  WHERE account_type = 'função'
    AND stage IN ('Despesas Empenhadas', 'Despesas Liquidadas', 'Despesas Pagas', 'Inscrição de Restos a Pagar Não Processados')
    AND fiscal_year IS NOT NULL AND institution IS NOT NULL AND entity_id IS NOT NULL
    AND state IS NOT NULL AND population IS NOT NULL AND function_code IS NOT NULL
    AND function_name IS NOT NULL
  GROUP BY fiscal_year, institution, entity_id, state, population, function_code, function_name
)
SELECT *, CASE WHEN committed > 0 THEN liquidated::DOUBLE / committed::DOUBLE END AS liquidation_rate,
          CASE WHEN liquidated > 0 THEN paid::DOUBLE / liquidated::DOUBLE END AS liquidated_paid_rate
FROM s"""

EXECUTION_RATE_CHANGE_SQL = f"""
WITH {EXECUTION_CTE},
yearly AS (
  SELECT fiscal_year, entity_id, function_code, CAST(SUM(committed) AS DECIMAL(28,2)) AS committed,
         CAST(SUM(paid) AS DECIMAL(28,2)) AS paid
  FROM function_execution GROUP BY fiscal_year, entity_id, function_code
),
rated AS (SELECT *, CASE WHEN committed > 0 THEN paid::DOUBLE / committed::DOUBLE END AS rate FROM yearly)
SELECT r.fiscal_year, r.entity_id, r.function_code, r.committed, r.paid, r.rate, p.rate AS previous_rate,
       (r.rate - p.rate) * 100 AS rate_change_points
FROM rated r LEFT JOIN rated p
  ON p.fiscal_year = r.fiscal_year - 1 AND p.entity_id = r.entity_id AND p.function_code = r.function_code"""

STAGE_COVERAGE_SQL = """
SELECT fiscal_year, entity_id, function_code,
       COALESCE(BOOL_OR(stage = 'Despesas Empenhadas'), FALSE) AS has_committed,
       COALESCE(BOOL_OR(stage = 'Despesas Liquidadas'), FALSE) AS has_liquidated,
       COALESCE(BOOL_OR(stage = 'Despesas Pagas'), FALSE) AS has_paid,
       COALESCE(BOOL_OR(stage = 'Inscrição de Restos a Pagar Não Processados'), FALSE) AS has_unprocessed_payables,
       (NOT COALESCE(BOOL_OR(stage = 'Despesas Empenhadas'), FALSE))::INTEGER
       + (NOT COALESCE(BOOL_OR(stage = 'Despesas Liquidadas'), FALSE))::INTEGER
       + (NOT COALESCE(BOOL_OR(stage = 'Despesas Pagas'), FALSE))::INTEGER
       + (NOT COALESCE(BOOL_OR(stage = 'Inscrição de Restos a Pagar Não Processados'), FALSE))::INTEGER AS missing_stages
FROM ledger
WHERE account_type = 'função' AND fiscal_year IS NOT NULL AND entity_id IS NOT NULL AND function_code IS NOT NULL
GROUP BY fiscal_year, entity_id, function_code"""

# One column per year of the history, 2019 to 2025.
ENTITY_FUNCTION_HISTORY_SQL = f"""
WITH {EXECUTION_CTE},
yearly AS (
  SELECT entity_id, function_code, fiscal_year,
         CASE WHEN SUM(committed) > 0 THEN SUM(paid)::DOUBLE / SUM(committed)::DOUBLE END AS rate
  FROM function_execution GROUP BY entity_id, function_code, fiscal_year
)
SELECT entity_id, function_code,
""" + ",\n".join(f"       MAX(rate) FILTER (WHERE fiscal_year = {y}) AS rate_{y}" for y in range(2019, 2026)) + """
FROM yearly GROUP BY entity_id, function_code"""

MONEY_LEFT_OUT_SQL = """
WITH r AS (
  SELECT fiscal_year, trim(stage, ' ') AS stage, entity_id, amount,
         CASE WHEN stage <> trim(stage, ' ') THEN 'estagio'
              WHEN function_code IS NULL OR function_name IS NULL THEN 'funcao'
              WHEN state IS NULL THEN 'estado'
              WHEN population IS NULL THEN 'populacao'
              ELSE 'incluida' END AS reason
  FROM ledger
  WHERE account_type = 'função' AND trim(stage, ' ') IN ('Despesas Empenhadas', 'Despesas Pagas')
)
SELECT fiscal_year, stage, reason, COUNT(*) AS rows, COUNT(DISTINCT entity_id) AS entities, SUM(amount) AS amount
FROM r GROUP BY ALL"""

UNUSUAL_SPENDING_SQL = f"""
WITH {EXECUTION_CTE},
x AS (SELECT *, ln(paid_per_capita) AS x FROM function_execution WHERE paid_per_capita > 0),
m AS (SELECT fiscal_year, function_code, MEDIAN(x) AS m, COUNT(*) AS rows_compared FROM x GROUP BY ALL),
d AS (SELECT fiscal_year, function_code, MEDIAN(ABS(x - m)) AS d FROM x JOIN m USING (fiscal_year, function_code) GROUP BY ALL),
s AS (SELECT *, 0.6745 * (x - m) / d AS score
      FROM x JOIN m USING (fiscal_year, function_code) JOIN d USING (fiscal_year, function_code) WHERE d > 0)
SELECT fiscal_year, institution, entity_id, state, population, function_code, function_name, paid_per_capita,
       exp(m) AS typical_per_capita, score, rows_compared
FROM s WHERE ABS(score) > 3.5"""

TOTALS_AT_EVERY_LEVEL_SQL = """
WITH rows AS (
  SELECT fiscal_year, state, function_code, entity_id,
         CASE WHEN stage = 'Despesas Empenhadas' THEN amount ELSE 0 END AS committed,
         CASE WHEN stage = 'Despesas Pagas' THEN amount ELSE 0 END AS paid
  FROM ledger WHERE account_type = 'função' AND stage IN ('Despesas Empenhadas', 'Despesas Pagas')
)
SELECT GROUPING(fiscal_year) = 0 AS by_year, GROUPING(state) = 0 AS by_state, GROUPING(function_code) = 0 AS by_function,
       fiscal_year, state, function_code, CAST(SUM(committed) AS DECIMAL(28,2)) AS committed, CAST(SUM(paid) AS DECIMAL(28,2)) AS paid,
       CASE WHEN SUM(committed) > 0 THEN SUM(paid)::DOUBLE / SUM(committed)::DOUBLE END AS rate,
       COUNT(DISTINCT entity_id) AS entities
FROM rows GROUP BY CUBE (fiscal_year, state, function_code)"""

RATE_CHANGE_CAUSES_SQL = f"""
WITH {EXECUTION_CTE},
f AS (
  SELECT fiscal_year, function_code, SUM(committed)::DOUBLE AS c, SUM(paid)::DOUBLE AS p
  FROM function_execution WHERE fiscal_year BETWEEN 2019 AND 2024 GROUP BY ALL
),
y AS (SELECT fiscal_year, SUM(c) AS c, SUM(p) AS p FROM f GROUP BY ALL HAVING SUM(c) > 0),
k AS (
  SELECT DISTINCT y.fiscal_year, f.function_code
  FROM y JOIN y AS b ON b.fiscal_year = y.fiscal_year - 1 JOIN f ON f.fiscal_year IN (y.fiscal_year, y.fiscal_year - 1)
),
s AS (
  SELECT k.fiscal_year, k.function_code, COALESCE(a.c, 0) AS c1, COALESCE(a.p, 0) AS p1, COALESCE(b.c, 0) AS c0, COALESCE(b.p, 0) AS p0,
         y1.c AS all_c1, y1.p AS all_p1, y0.c AS all_c0, y0.p AS all_p0
  FROM k JOIN y AS y1 ON y1.fiscal_year = k.fiscal_year JOIN y AS y0 ON y0.fiscal_year = k.fiscal_year - 1
  LEFT JOIN f AS a ON a.fiscal_year = k.fiscal_year AND a.function_code = k.function_code
  LEFT JOIN f AS b ON b.fiscal_year = k.fiscal_year - 1 AND b.function_code = k.function_code
),
r AS (
  SELECT *, CASE WHEN c1 > 0 AND c0 > 0 THEN 50 * (c1 / all_c1 + c0 / all_c0) * (p1 / c1 - p0 / c0) ELSE 0 END AS rate_points FROM s
)
SELECT fiscal_year, function_code, rate_points,
       100 * (p1 / all_c1 - p0 / all_c0 - (all_p1 / all_c1 + all_p0 / all_c0) / 2 * (c1 / all_c1 - c0 / all_c0)) - rate_points AS mix_points
FROM r"""
