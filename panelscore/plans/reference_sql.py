"""DuckDB statements of what the queries return, used to test the Spark jobs.

Each statement reads views named after the input tables (panel_raw,
series_meta, direction_overrides, series_notes, panel_revisions) and is
independent of the Spark code: the shared steps (wide -> long, pillar lookup,
direction table, normalized scores, country scores) are written once below as
SQL common table expressions and prefixed to every statement that needs them.
Rounding follows the same integer arithmetic as the Spark jobs (cents,
millionths, truncating integer division), so both engines agree exactly.
"""

from __future__ import annotations

from panelscore.config import DIRECTION_RULES, PILLAR_RULES, RATIONALE_DEFAULT, RATIONALE_RULES

YEAR_COLS = ", ".join(f"column{k}" for k in range(5, 71))
NUM_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _case(col: str, rules, default: str, wrap: bool) -> str:
    parts = [f"WHEN {col} ILIKE {_q(f'%{p}%' if wrap else p)} THEN {_q(v)}" for p, v in rules]
    return "CASE " + " ".join(parts) + f" ELSE {_q(default)} END"


PILLAR_CASE = _case("Topic", PILLAR_RULES, "U", wrap=False)
DIRECTION_CASE = _case("Unit_of_measure", DIRECTION_RULES, "Higher_Better", wrap=True)
RATIONALE_CASE = _case("Unit_of_measure", RATIONALE_RULES, RATIONALE_DEFAULT, wrap=True)

CTES = {
    "wide": f"""wide AS (
  SELECT column1 AS Country_Name, column2 AS Country_Code, column3 AS Indicator_Name, column4 AS Indicator_Code, {YEAR_COLS}
  FROM panel_raw
  WHERE NOT (coalesce(column1 = 'Country Name', false) OR coalesce(column2 = 'Country Code', false)))""",
    "cells": f"""cells AS (
  SELECT Country_Name, Country_Code, Indicator_Name, Indicator_Code,
         CAST(substr(k, 7) AS INTEGER) + 1955 AS Year, v AS Raw_Text,
         regexp_replace(v, '^\\s+|\\s+$', '', 'g') AS t
  FROM (UNPIVOT wide ON {YEAR_COLS} INTO NAME k VALUE v))""",
    "long": f"""long AS (
  SELECT Country_Name, Country_Code, Indicator_Name, Indicator_Code, Year, TRY_CAST(t AS DOUBLE) AS Value
  FROM cells
  WHERE regexp_full_match(t, '{NUM_RE}') AND isfinite(TRY_CAST(t AS DOUBLE)))""",
    "lookup": f"""lookup AS (
  SELECT DISTINCT Series_Code AS Indicator_Code, {PILLAR_CASE} AS ESG_Category
  FROM series_meta WHERE Series_Code IS NOT NULL)""",
    "units": f"""units AS (
  SELECT Series_Code AS Indicator_Code, Unit_of_measure AS Unit, {DIRECTION_CASE} AS Directionality,
         {RATIONALE_CASE} AS Rationale
  FROM series_meta WHERE Series_Code IS NOT NULL)""",
    "direction": """direction AS (
  SELECT u.Indicator_Code, u.Unit,
         CASE WHEN o.Indicator_Code IS NOT NULL THEN o.New_Directionality ELSE u.Directionality END AS Directionality,
         CASE WHEN o.Indicator_Code IS NOT NULL THEN o.New_Rationale ELSE u.Rationale END AS Rationale
  FROM units u LEFT JOIN direction_overrides o ON u.Indicator_Code = o.Indicator_Code)""",
    "stats": """stats AS (
  SELECT Indicator_Code, count(*) AS total, count(Value) AS present,
         min(Value) FILTER (WHERE Year BETWEEN 2020 AND 2025) AS mn,
         max(Value) FILTER (WHERE Year BETWEEN 2020 AND 2025) AS mx
  FROM long WHERE Year >= 2000 GROUP BY Indicator_Code)""",
    "ctx": """ctx AS (
  SELECT s.Indicator_Code, s.mn, s.mx, l.ESG_Category, d.Directionality
  FROM stats s LEFT JOIN lookup l ON s.Indicator_Code = l.Indicator_Code
       LEFT JOIN direction d ON s.Indicator_Code = d.Indicator_Code
  WHERE (s.present * 20000 + s.total) // (2 * s.total) > 3000)""",
    "scored": """scored AS (
  SELECT r.Indicator_Code, r.Country_Name, r.Country_Code, r.Year, r.Value, c.ESG_Category, c.mn, c.mx, c.Directionality,
         CASE WHEN r.Value IS NULL THEN NULL
              WHEN c.mn = c.mx THEN 5000
              WHEN c.Directionality = 'Higher_Better'
                THEN CAST(sign((r.Value - c.mn) / (c.mx - c.mn) * 100) * floor(abs((r.Value - c.mn) / (c.mx - c.mn) * 100) * 100 + 0.5) AS BIGINT)
              WHEN c.Directionality = 'Lower_Better'
                THEN CAST(sign((c.mx - r.Value) / (c.mx - c.mn) * 100) * floor(abs((c.mx - r.Value) / (c.mx - c.mn) * 100) * 100 + 0.5) AS BIGINT)
         END AS cents
  FROM long r JOIN ctx c ON r.Indicator_Code = c.Indicator_Code
  WHERE r.Year >= 2000)""",
    "normalized": """normalized AS (
  SELECT Indicator_Code, Country_Name, Country_Code, Year, CAST(Value AS DECIMAL(18,6)) AS Value, ESG_Category,
         CAST(mn AS DECIMAL(18,6)) AS Min_Value, CAST(mx AS DECIMAL(18,6)) AS Max_Value, Directionality,
         CAST(CAST(cents AS DECIMAL(18,2)) * 0.01 AS DECIMAL(5,2)) AS Normalized_Score, cents
  FROM scored)""",
    "means": """means AS (
  SELECT Country_Code, Year, min(Country_Name) AS Country_Name,
         count(cents) FILTER (WHERE ESG_Category = 'E') AS ne,
         count(cents) FILTER (WHERE ESG_Category = 'S') AS ns,
         count(cents) FILTER (WHERE ESG_Category = 'G') AS ng,
         CAST(sum(cents) FILTER (WHERE ESG_Category = 'E') AS BIGINT) AS se,
         CAST(sum(cents) FILTER (WHERE ESG_Category = 'S') AS BIGINT) AS ss,
         CAST(sum(cents) FILTER (WHERE ESG_Category = 'G') AS BIGINT) AS sg
  FROM normalized GROUP BY Country_Code, Year)""",
    "pm": """pm AS (
  SELECT *, CASE WHEN ne > 0 THEN (se * 10000) // ne END AS me,
            CASE WHEN ns > 0 THEN (ss * 10000) // ns END AS ms,
            CASE WHEN ng > 0 THEN (sg * 10000) // ng END AS mg
  FROM means)""",
    "tiered": """tiered AS (
  SELECT *, ntile(5) OVER (PARTITION BY Year ORDER BY cm DESC, Country_Code ASC NULLS FIRST) AS b
  FROM (SELECT *, (coalesce(me, 0) + coalesce(ms, 0) + coalesce(mg, 0)) // 3 AS cm FROM pm))""",
    "scores": """scores AS (
  SELECT Country_Name, Country_Code, Year,
         CAST(CAST(sign(me) * ((abs(me) + 5000) // 10000) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(5,2)) AS E_Score,
         CAST(CAST(sign(ms) * ((abs(ms) + 5000) // 10000) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(5,2)) AS S_Score,
         CAST(CAST(sign(mg) * ((abs(mg) + 5000) // 10000) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(5,2)) AS G_Score,
         CAST(CAST(sign(cm) * ((abs(cm) + 5000) // 10000) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(5,2)) AS ESG_Score,
         CASE WHEN b = 1 THEN 'High' WHEN b IN (2, 3, 4) THEN 'Medium' WHEN b = 5 THEN 'Low' END AS ESG_Tier,
         ne AS E_Indicator_Count, ns AS S_Indicator_Count, ng AS G_Indicator_Count
  FROM tiered)""",
    "win": f"""win AS (
  SELECT Country_Code, Indicator_Code, Year, num FROM (
    SELECT *, row_number() OVER (PARTITION BY Country_Code, Indicator_Code, Year
                                 ORDER BY released_at DESC, Value IS NOT NULL DESC, num DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT Country_Code, Indicator_Code, Year, Value, released_at,
                 TRY_CAST(regexp_replace(Value, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS num
          FROM panel_revisions
          WHERE released_at <= {{as_of}}
            AND (Value IS NULL OR (regexp_full_match(regexp_replace(Value, '^\\s+|\\s+$', '', 'g'), '{NUM_RE}')
                 AND isfinite(TRY_CAST(regexp_replace(Value, '^\\s+|\\s+$', '', 'g') AS DOUBLE))))))
  WHERE rn = 1)""",
    "revised": """revised AS (
  SELECT Country_Name, Country_Code, Indicator_Name, Indicator_Code, Year, Value FROM long l
  WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.Country_Code = l.Country_Code
                    AND w.Indicator_Code = l.Indicator_Code AND w.Year = l.Year)
  UNION ALL
  SELECT en.Country_Name, w.Country_Code, coalesce(inn.nm, sm.Indicator_Name) AS Indicator_Name, w.Indicator_Code,
         w.Year, w.num AS Value
  FROM win w
  LEFT JOIN (SELECT Country_Code, min(Country_Name) AS Country_Name FROM long GROUP BY 1) en
         ON en.Country_Code = w.Country_Code
  LEFT JOIN (SELECT Indicator_Code, min(Indicator_Name) AS nm FROM long GROUP BY 1) inn
         ON inn.Indicator_Code = w.Indicator_Code
  LEFT JOIN (SELECT Series_Code, Indicator_Name FROM series_meta WHERE Series_Code IS NOT NULL) sm
         ON sm.Series_Code = w.Indicator_Code
  WHERE w.num IS NOT NULL)""",
}

ORDER = list(CTES)
DEPENDS = {
    "wide": [],
    "cells": ["wide"],
    "long": ["cells"],
    "lookup": [],
    "units": [],
    "direction": ["units"],
    "stats": ["long"],
    "ctx": ["stats", "lookup", "direction"],
    "scored": ["long", "ctx"],
    "normalized": ["scored"],
    "means": ["normalized"],
    "pm": ["means"],
    "tiered": ["pm"],
    "scores": ["tiered"],
    "win": [],
    "revised": ["long", "win"],
}


def with_ctes(needs: list[str], body: str) -> str:
    """Prefix the common table expressions `body` needs, in dependency order."""
    seen: set[str] = set()

    def visit(n):
        if n in seen:
            return
        for d in DEPENDS[n]:
            visit(d)
        seen.add(n)

    for n in needs:
        visit(n)
    parts = [CTES[n] for n in ORDER if n in seen]
    return ("WITH " + ",\n".join(parts) + "\n" if parts else "") + body


LONG_COLS = "Country_Name, Country_Code, Indicator_Name, Indicator_Code, Year, Value"
SCORE_COLS = (
    "Country_Name, Country_Code, Year, E_Score, S_Score, G_Score, ESG_Score, ESG_Tier, "
    "E_Indicator_Count, S_Indicator_Count, G_Indicator_Count"
)
NORMALIZED_COLS = (
    "Indicator_Code, Country_Name, Country_Code, Year, Value, ESG_Category, Min_Value, Max_Value, "
    "Directionality, Normalized_Score"
)

STATEMENTS = {
    "reshape_long_panel": (["long"], f"SELECT {LONG_COLS} FROM long"),
    "write_long_partitioned": (["long"], f"SELECT {LONG_COLS} FROM long"),
    "quarantine_bad_cells": (
        ["cells"],
        f"SELECT Country_Code, Indicator_Code, Year, Raw_Text FROM cells WHERE t <> '' AND NOT "
        f"(regexp_full_match(t, '{NUM_RE}') AND coalesce(isfinite(TRY_CAST(t AS DOUBLE)), false))",
    ),
    "profile_wide_cardinality": (
        ["wide"],
        "SELECT count(*) AS total_records, count(DISTINCT Country_Name) AS total_countries, "
        "count(DISTINCT Indicator_Name) AS total_indicators FROM wide",
    ),
    "profile_wide_nulls_by_year": (
        ["wide"],
        " UNION ALL ".join(
            f"SELECT '{y}' AS year, CAST(count(*) FILTER (WHERE column{y - 1955} IS NULL OR "
            f"regexp_replace(column{y - 1955}, '^\\s+|\\s+$', '', 'g') = '') AS BIGINT) AS null_count, "
            f"count(*) AS total FROM wide"
            for y in (1960, 1970, 1980, 1990, 2000, 2010, 2020, 2025)
        ),
    ),
    "profile_value_range": (
        ["long"],
        "SELECT 'Min value' AS metric, min(Value) AS value FROM long WHERE Year = 2020 UNION ALL "
        "SELECT 'Max value', max(Value) FROM long WHERE Year = 2020 UNION ALL "
        "SELECT 'Avg value', avg(Value) FROM long WHERE Year = 2020",
    ),
    "sample_recent_rows": (
        ["wide"],
        'SELECT Country_Name, Indicator_Name, "2019", "2020", "2021", "2022", "2023", "2024", "2025" FROM ('
        'SELECT Country_Name, Indicator_Name, Indicator_Code, Country_Code, column64 AS "2019", column65 AS "2020", '
        'column66 AS "2021", column67 AS "2022", column68 AS "2023", column69 AS "2024", column70 AS "2025" FROM wide '
        "WHERE regexp_replace(column69, '^\\s+|\\s+$', '', 'g') <> '' "
        "AND regexp_replace(column70, '^\\s+|\\s+$', '', 'g') <> '') "
        'ORDER BY Country_Name ASC NULLS FIRST, Indicator_Code, Country_Code, Indicator_Name, '
        '"2019" NULLS FIRST, "2020" NULLS FIRST, "2021" NULLS FIRST, "2022" NULLS FIRST, "2023" NULLS FIRST, '
        '"2024" NULLS FIRST, "2025" NULLS FIRST LIMIT 20',
    ),
    "profile_long_panel": (
        ["long"],
        "SELECT count(*) AS row_count, min(Year) AS min_year, max(Year) AS max_year, "
        "count(DISTINCT Country_Name) AS country_count, count(DISTINCT Indicator_Name) AS indicator_count, "
        "min(Value) AS min_val, max(Value) AS max_val, avg(Value) AS avg_val, stddev_samp(Value) AS stddev_val FROM long",
    ),
    "read_series_notes": (
        [],
        "SELECT SeriesCode, Year AS Year_Label, CASE WHEN regexp_full_match(Year, 'YR[0-9]{4}') "
        "THEN CAST(substr(Year, 3, 4) AS INTEGER) END AS Year, DESCRIPTION FROM series_notes",
    ),
    "distinct_topics": ([], "SELECT DISTINCT Topic FROM series_meta"),
    "series_key_violations": (
        [],
        f"SELECT Series_Code, count(*) AS row_count, count(DISTINCT p) AS pillar_count FROM "
        f"(SELECT Series_Code, {PILLAR_CASE} AS p FROM series_meta) GROUP BY Series_Code "
        f"HAVING Series_Code IS NULL OR count(*) > 1 OR count(DISTINCT p) > 1",
    ),
    "build_category_lookup": (["lookup"], "SELECT Indicator_Code, ESG_Category FROM lookup"),
    "tag_long_categories": (
        ["long", "lookup"],
        f"SELECT l.Country_Name, l.Country_Code, l.Indicator_Name, l.Indicator_Code, l.Year, l.Value, k.ESG_Category "
        f"FROM long l LEFT JOIN lookup k ON l.Indicator_Code = k.Indicator_Code",
    ),
    "category_summary": (
        ["long", "lookup"],
        "SELECT k.ESG_Category, count(DISTINCT l.Indicator_Code) AS indicator_count, count(*) AS total_rows "
        "FROM long l JOIN lookup k ON l.Indicator_Code = k.Indicator_Code GROUP BY k.ESG_Category",
    ),
    "preview_long_ordered": (
        ["long"],
        f"SELECT {LONG_COLS} FROM long ORDER BY Country_Name ASC NULLS FIRST, Indicator_Code, Year, "
        f"Country_Code, Value LIMIT 10",
    ),
    "build_directionality": (["direction"], "SELECT Indicator_Code, Unit, Directionality, Rationale FROM direction"),
    "override_match_count": (
        ["units"],
        "SELECT count(*) AS Updated_Rows FROM units WHERE Indicator_Code IN (SELECT Indicator_Code FROM direction_overrides)",
    ),
    "direction_distribution": (
        ["direction"],
        "SELECT Directionality, count(*) AS Indicator_Count, string_agg(Indicator_Code, ', ' ORDER BY Indicator_Code) "
        "AS Examples FROM direction GROUP BY Directionality",
    ),
    "unmatched_indicators": (
        ["long"],
        "SELECT Indicator_Code, count(*) AS row_count, count(DISTINCT Country_Code) AS entity_count, "
        "min(Year) AS first_year, max(Year) AS last_year FROM long WHERE Indicator_Code NOT IN "
        "(SELECT Series_Code FROM series_meta WHERE Series_Code IS NOT NULL) GROUP BY Indicator_Code",
    ),
    "build_indicator_coverage": (
        ["stats"],
        "SELECT Indicator_Code, total AS Total_Records, present AS Non_Null_Records, "
        "CAST(CAST((present * 20000 + total) // (2 * total) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(5,2)) AS Coverage_Pct, "
        "(present * 20000 + total) // (2 * total) > 3000 AS Meets_Threshold FROM stats",
    ),
    "indicator_coverage_grid": (
        ["long"],
        "SELECT p.Indicator_Code, g.total AS Total_Records, p.present AS Non_Null_Records, "
        "CAST(CAST((present * 20000 + total) // (2 * total) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(5,2)) AS Coverage_Pct, "
        "(present * 20000 + total) // (2 * total) > 3000 AS Meets_Threshold "
        "FROM (SELECT Indicator_Code, count(*) AS present FROM (SELECT DISTINCT Indicator_Code, Country_Code, Year "
        "FROM long WHERE Year >= 2000) GROUP BY Indicator_Code) p, "
        "(SELECT count(DISTINCT Country_Code) * count(DISTINCT Year) AS total FROM long WHERE Year >= 2000) g",
    ),
    "coverage_summary": (
        ["stats", "lookup"],
        "SELECT coalesce(k.ESG_Category, 'N/A') AS ESG_Category, count(*) AS Total_Indicators, "
        "count(*) FILTER (WHERE (present * 20000 + total) // (2 * total) > 3000) AS Above_30pct_Coverage, "
        "CAST(((count(*) FILTER (WHERE (present * 20000 + total) // (2 * total) > 3000)) * 20000 + count(*)) "
        "// (2 * count(*)) AS DOUBLE) / 100.0 AS Coverage_Rate_Pct "
        "FROM stats s LEFT JOIN lookup k ON s.Indicator_Code = k.Indicator_Code GROUP BY 1",
    ),
    "baseline_minmax": (
        ["long"],
        "SELECT Indicator_Code, min(Value) AS Min_Value, max(Value) AS Max_Value, min(Value) = max(Value) AS Equal_Bounds "
        "FROM long WHERE Year BETWEEN 2020 AND 2025 GROUP BY Indicator_Code",
    ),
    "build_normalized_scores": (["normalized"], f"SELECT {NORMALIZED_COLS} FROM normalized"),
    "normalized_scores_overflow_null": (["normalized"], f"SELECT {NORMALIZED_COLS} FROM normalized"),
    "find_peer_countries": (
        ["normalized"],
        "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Country_Code ORDER BY distance, peer_code)::INT AS rank FROM ("
        "WITH x AS (SELECT Country_Code, Indicator_Code, avg(Normalized_Score::DOUBLE) AS x FROM normalized "
        "SEMI JOIN (SELECT Country_Code FROM entity_meta WHERE Entity_Type = 'Country') USING (Country_Code) "
        "WHERE Year BETWEEN 2020 AND 2025 AND ESG_Category IN ('E', 'S', 'G') AND Normalized_Score IS NOT NULL GROUP BY ALL), "
        "k AS (SELECT Country_Code, count(*) AS own FROM x GROUP BY ALL) "
        "SELECT a.Country_Code, b.Country_Code AS peer_code, round(sqrt(avg((a.x - b.x) ** 2)), 6) AS distance, count(*) AS shared_indicators "
        "FROM x a JOIN x b ON a.Indicator_Code = b.Indicator_Code AND a.Country_Code <> b.Country_Code JOIN k ON k.Country_Code = a.Country_Code "
        "GROUP BY a.Country_Code, b.Country_Code HAVING 2 * count(*) >= any_value(own))) WHERE rank <= 10",
    ),
    "normalized_detail_view": (
        ["normalized", "direction"],
        "SELECT n.Country_Name, n.Country_Code, n.Year, n.Indicator_Code, n.ESG_Category, n.Value AS Raw_Value, "
        "n.Min_Value AS Indicator_Min_2020_2025, n.Max_Value AS Indicator_Max_2020_2025, n.Directionality, "
        "n.Normalized_Score, d.Unit, d.Rationale AS Directionality_Rationale "
        "FROM normalized n LEFT JOIN direction d ON n.Indicator_Code = d.Indicator_Code",
    ),
    "normalized_out_of_range": (
        ["normalized"],
        "SELECT Indicator_Code, count(*) FILTER (WHERE Normalized_Score < 0 OR Normalized_Score > 100) AS out_count, "
        "min(Normalized_Score) AS min_score, max(Normalized_Score) AS max_score, "
        "min(Year) FILTER (WHERE Normalized_Score < 0 OR Normalized_Score > 100) AS first_year "
        "FROM normalized GROUP BY Indicator_Code HAVING out_count > 0",
    ),
    "score_key_violations": (
        ["normalized"],
        "SELECT Country_Code, Year, count(DISTINCT Country_Name) + max(CASE WHEN Country_Name IS NULL THEN 1 ELSE 0 END) "
        "AS name_count, array_to_string(list_sort(list(DISTINCT Country_Name) FILTER (WHERE Country_Name IS NOT NULL)), ' | ') "
        "AS names FROM normalized GROUP BY Country_Code, Year HAVING name_count > 1",
    ),
    "indicator_score_leaders": (
        ["normalized"],
        "SELECT Indicator_Code, Year, rank, Country_Code, Normalized_Score FROM ("
        "SELECT *, CAST(row_number() OVER (PARTITION BY Indicator_Code, Year ORDER BY Normalized_Score DESC, "
        "Country_Code) AS INTEGER) AS rank FROM (SELECT Indicator_Code, Year, Country_Code, max(Normalized_Score) "
        "AS Normalized_Score FROM normalized WHERE Normalized_Score IS NOT NULL GROUP BY ALL)) WHERE rank <= 10",
    ),
    "build_country_scores": (["scores"], f"SELECT {SCORE_COLS} FROM scores"),
    "export_scores_by_year": (["scores"], f"SELECT {SCORE_COLS} FROM scores"),
    "score_panel_end_to_end": (["scores"], f"SELECT {SCORE_COLS} FROM scores"),
    "scores_detailed_view": (
        ["scores"],
        "SELECT Country_Name, Country_Code, Year, ESG_Score, ESG_Tier, E_Score, S_Score, G_Score, "
        "E_Indicator_Count, S_Indicator_Count, G_Indicator_Count, "
        "CAST((E_Indicator_Count * 2000 + 35) // 70 AS DOUBLE) / 10.0 AS E_Coverage_Pct, "
        "CAST((S_Indicator_Count * 2000 + 28) // 56 AS DOUBLE) / 10.0 AS S_Coverage_Pct, "
        "CAST((G_Indicator_Count * 2000 + 17) // 34 AS DOUBLE) / 10.0 AS G_Coverage_Pct, "
        "CASE WHEN E_Indicator_Count + S_Indicator_Count + G_Indicator_Count >= 68 THEN 'Complete' "
        "WHEN E_Indicator_Count + S_Indicator_Count + G_Indicator_Count >= 60 THEN 'Good' ELSE 'Partial' END "
        "AS Data_Quality FROM scores",
    ),
    "top_countries": (
        ["scores"],
        "SELECT CAST(row_number() OVER (ORDER BY ESG_Score DESC, Country_Code ASC NULLS FIRST) AS INTEGER) AS rank, "
        "Country_Code, Country_Name, Year, E_Score, S_Score, G_Score, ESG_Score, ESG_Tier, E_Indicator_Count, "
        "S_Indicator_Count, G_Indicator_Count FROM scores WHERE Year = 2025 "
        "ORDER BY ESG_Score DESC, Country_Code ASC NULLS FIRST LIMIT 20",
    ),
    "tier_distribution": (
        ["scores"],
        "SELECT ESG_Tier, count(DISTINCT Country_Code) AS Country_Count, "
        "CAST(CAST(sign(m) * ((abs(m) + 5000) // 10000) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(5,2)) AS Avg_ESG_Score, "
        "min(ESG_Score) AS Min_ESG_Score, max(ESG_Score) AS Max_ESG_Score FROM ("
        "SELECT *, (CAST(sum(CAST(ESG_Score * 100 AS BIGINT)) OVER (PARTITION BY ESG_Tier) AS BIGINT) * 10000) "
        "// count(*) OVER (PARTITION BY ESG_Tier) AS m FROM scores WHERE Year = 2025) GROUP BY ESG_Tier, m",
    ),
    "country_score_history": (
        ["scores"],
        "SELECT Country_Code, Year, ESG_Score, ESG_Tier, lag(Year) OVER w AS prev_year, "
        "CAST(ESG_Score - lag(ESG_Score) OVER w AS DECIMAL(6,2)) AS ESG_Change, lag(ESG_Tier) OVER w AS prev_tier "
        "FROM scores WINDOW w AS (PARTITION BY Country_Code ORDER BY Year)",
    ),
    "tier_transitions": (
        ["scores"],
        "SELECT b.Year, a.ESG_Tier AS from_tier, b.ESG_Tier AS to_tier, count(*) AS entity_count "
        "FROM scores a JOIN scores b ON a.Country_Code = b.Country_Code AND a.Year = b.Year - 1 GROUP BY 1, 2, 3",
    ),
    "composite_percentile": (
        ["scores"],
        "SELECT Country_Code, Year, ESG_Score, CAST(percent_rank() OVER (PARTITION BY Year ORDER BY ESG_Score) AS DOUBLE) "
        "AS pct_rank FROM scores",
    ),
    "pillar_leaderboards": (
        ["scores"],
        "SELECT Year, pillar, rank, Country_Code, Country_Name, score FROM (SELECT *, CAST(row_number() OVER "
        "(PARTITION BY Year, pillar ORDER BY score DESC, Country_Code) AS INTEGER) AS rank FROM ("
        "SELECT Year, 'E' AS pillar, Country_Code, Country_Name, E_Score AS score FROM scores UNION ALL "
        "SELECT Year, 'S', Country_Code, Country_Name, S_Score FROM scores UNION ALL "
        "SELECT Year, 'G', Country_Code, Country_Name, G_Score FROM scores) WHERE score IS NOT NULL) WHERE rank <= 10",
    ),
    "scores_wide_by_year": (
        ["scores"],
        "SELECT Country_Code, min(Country_Name) AS Country_Name, "
        + ", ".join(f"max(ESG_Score) FILTER (WHERE Year = {y}) AS y{y}" for y in range(2000, 2026))
        + " FROM scores GROUP BY Country_Code",
    ),
    "entity_data_gaps": (
        ["long"],
        "SELECT Country_Code, count(DISTINCT Indicator_Code) AS indicator_count, "
        "count(DISTINCT Indicator_Code) FILTER (WHERE Year BETWEEN 2020 AND 2025) AS baseline_count, "
        "count(DISTINCT Indicator_Code) FILTER (WHERE Year = 2025) AS latest_count, max(Year) AS last_year "
        "FROM long GROUP BY Country_Code",
    ),
    "latest_value_per_indicator": (
        ["long"],
        "SELECT Country_Code, Indicator_Code, max(Year) AS latest_year, arg_max(v, Year) AS latest_value, "
        "count(*) AS years_reported FROM (SELECT Country_Code, Indicator_Code, Year, max(Value) AS v FROM long "
        "GROUP BY ALL) GROUP BY ALL",
    ),
    "indicator_year_density": (
        ["long"],
        "SELECT Indicator_Code, Year, count(DISTINCT Country_Code) AS entity_count, count(*) AS row_count "
        "FROM long GROUP BY Indicator_Code, Year",
    ),
    "duplicate_observations": (
        ["long"],
        "SELECT Country_Code, Indicator_Code, Year, count(*) AS row_count, count(DISTINCT Value) AS distinct_values, "
        "min(Value) AS min_value, max(Value) AS max_value FROM long GROUP BY ALL HAVING count(*) > 1",
    ),
    "dedup_revision_feed": (
        [],
        "SELECT Country_Code, Indicator_Code, Year, Value, released_at, release_id, source, count(*) AS copies "
        "FROM panel_revisions GROUP BY ALL",
    ),
    "revision_release_summary": (
        [],
        "SELECT release_id, count(*) AS row_count, count(DISTINCT Country_Code) AS entity_count, "
        "count(DISTINCT Indicator_Code) AS indicator_count, count(*) FILTER (WHERE Value IS NULL) AS withdrawn_count, "
        "count(*) FILTER (WHERE Year < 2015) AS backfill_count, min(released_at) AS first_released_at, "
        "max(released_at) AS last_released_at FROM (SELECT DISTINCT * FROM panel_revisions) GROUP BY release_id",
    ),
}

PILLAR_UNION = (
    "SELECT Year, 'E' AS pillar, Country_Code, Country_Name, E_Score AS score FROM scores UNION ALL "
    "SELECT Year, 'S', Country_Code, Country_Name, S_Score FROM scores UNION ALL "
    "SELECT Year, 'G', Country_Code, Country_Name, G_Score FROM scores"
)
TOP_INDICATOR = (
    "(SELECT Indicator_Code FROM long WHERE Year >= 2000 GROUP BY Indicator_Code "
    "ORDER BY count(*) DESC, Indicator_Code LIMIT 1)"
)
FEED_COLS = "Country_Code, Indicator_Code, Year, Value, released_at, release_id, source"

STATEMENTS.update(
    {
        "pillar_year_trend": (
            ["scores"],
            "SELECT Year, pillar, count(score) AS entity_count, avg(CAST(score AS DOUBLE)) AS avg_score, "
            "min(CAST(score AS DOUBLE)) AS min_score, max(CAST(score AS DOUBLE)) AS max_score FROM ("
            + PILLAR_UNION
            + " UNION ALL SELECT Year, 'ESG', Country_Code, Country_Name, ESG_Score FROM scores) GROUP BY Year, pillar",
        ),
        "top_movers": (
            ["scores"],
            "SELECT Year, direction, rank, Country_Code, ESG_Change, prev_year FROM ("
            "SELECT *, CAST(row_number() OVER (PARTITION BY Year, direction ORDER BY abs(ESG_Change) DESC, Country_Code) "
            "AS INTEGER) AS rank FROM (SELECT *, CASE WHEN ESG_Change > 0 THEN 'up' ELSE 'down' END AS direction FROM ("
            "SELECT Country_Code, Year, CAST(ESG_Score - lag(ESG_Score) OVER w AS DECIMAL(6,2)) AS ESG_Change, "
            "lag(Year) OVER w AS prev_year FROM scores WINDOW w AS (PARTITION BY Country_Code ORDER BY Year)) "
            "WHERE ESG_Change IS NOT NULL AND ESG_Change <> 0)) WHERE rank <= 10",
        ),
        "score_drivers": (
            ["normalized"],
            "SELECT Country_Code, Year, Indicator_Code, ESG_Category, score, pillar_mean, score - pillar_mean AS deviation "
            "FROM (SELECT *, CAST((sum(s) OVER w * 10000) // sum(n) OVER w AS DOUBLE) / 1e6 AS pillar_mean FROM ("
            "SELECT Country_Code, Year, Indicator_Code, ESG_Category, avg(CAST(Normalized_Score AS DOUBLE)) AS score, "
            "sum(cents) AS s, count(cents) AS n FROM normalized WHERE ESG_Category IN ('E', 'S', 'G') "
            "AND cents IS NOT NULL GROUP BY ALL) WINDOW w AS (PARTITION BY Country_Code, Year, ESG_Category))",
        ),
        "indicator_trend_slope": (
            ["long"],
            "SELECT Country_Code, Indicator_Code, count(*) AS n_years, CASE WHEN count(*) >= 2 AND var_pop(Year) > 0 "
            "THEN covar_pop(y, Year) / var_pop(Year) END AS slope, min(Year) AS first_year, max(Year) AS last_year "
            "FROM (SELECT Country_Code, Indicator_Code, Year, avg(Value) AS y FROM long WHERE Year BETWEEN 2000 AND 2025 "
            "GROUP BY ALL) GROUP BY ALL",
        ),
        "direction_from_correlation": (
            ["long"],
            "SELECT Indicator_Code, n_pairs, c AS corr, CASE WHEN c >= 0 THEN 'Higher_Better' WHEN c < 0 "
            "THEN 'Lower_Better' END AS suggested FROM (SELECT x.Indicator_Code, count(r.rx) AS n_pairs, "
            "CASE WHEN count(r.rx) >= 3 AND var_pop(CASE WHEN r.rx IS NOT NULL THEN x.x END) > 0 AND var_pop(r.rx) > 0 "
            "THEN corr(x.x, r.rx) END AS c FROM (SELECT Country_Code, Year, Indicator_Code, avg(Value) AS x FROM long "
            "WHERE Year BETWEEN 2020 AND 2025 GROUP BY ALL) x LEFT JOIN (SELECT Country_Code, Year, avg(Value) AS rx "
            f"FROM long WHERE Year BETWEEN 2020 AND 2025 AND Indicator_Code = {TOP_INDICATOR} GROUP BY ALL) r "
            f"ON x.Country_Code = r.Country_Code AND x.Year = r.Year WHERE x.Indicator_Code <> {TOP_INDICATOR} "
            "GROUP BY x.Indicator_Code)",
        ),
        "apply_panel_revisions": (["revised"], f"SELECT {LONG_COLS} FROM revised"),
        "stream_panel_revisions": (["revised"], f"SELECT {LONG_COLS} FROM revised"),
        "panel_as_of": (["revised"], f"SELECT {LONG_COLS} FROM revised"),
        "revision_quarantine": (
            [],
            f"SELECT DISTINCT {FEED_COLS} FROM panel_revisions WHERE Value IS NOT NULL AND NOT coalesce("
            f"regexp_full_match(regexp_replace(Value, '^\\s+|\\s+$', '', 'g'), '{NUM_RE}') AND "
            "isfinite(TRY_CAST(regexp_replace(Value, '^\\s+|\\s+$', '', 'g') AS DOUBLE)), false)",
        ),
        "revision_conflicts": (
            [],
            "SELECT Country_Code, Indicator_Code, Year, released_at, count(*) AS value_count, "
            "array_to_string(list_sort(list(Value) FILTER (WHERE Value IS NOT NULL)), ', ') AS values, "
            "bool_or(Value IS NULL) AS has_withdrawal FROM (SELECT DISTINCT Country_Code, Indicator_Code, Year, "
            "released_at, Value FROM panel_revisions) GROUP BY ALL HAVING count(*) > 1",
        ),
        "indicator_catalog": (
            ["long", "lookup", "direction"],
            "SELECT s.Series_Code AS Indicator_Code, s.Indicator_Name, s.Topic, s.Unit_of_measure AS Unit, "
            "k.ESG_Category, d.Directionality, s.Series_Code IN (SELECT Indicator_Code FROM direction_overrides) "
            "AS overridden, coalesce(nc.n, 0) AS note_count, coalesce(u.e, 0) AS entity_count, "
            "coalesce(u.r, 0) AS row_count FROM series_meta s "
            "LEFT JOIN lookup k ON k.Indicator_Code = s.Series_Code "
            "LEFT JOIN direction d ON d.Indicator_Code = s.Series_Code "
            "LEFT JOIN (SELECT SeriesCode, count(*) AS n FROM series_notes GROUP BY 1) nc ON nc.SeriesCode = s.Series_Code "
            "LEFT JOIN (SELECT Indicator_Code, count(DISTINCT Country_Code) AS e, count(*) AS r FROM long GROUP BY 1) u "
            "ON u.Indicator_Code = s.Series_Code",
        ),
        "type_conformance_report": (
            ["scored"],
            "SELECT * FROM (SELECT 'code_length' AS \"check\", Country_Code, Indicator_Code, Year FROM scored "
            "WHERE length(Indicator_Code) > 50 OR length(Country_Code) > 10 UNION ALL "
            "SELECT 'name_length', Country_Code, Indicator_Code, Year FROM scored WHERE length(Country_Name) > 100 "
            "UNION ALL SELECT 'value_overflow', Country_Code, Indicator_Code, Year FROM scored WHERE abs(Value) >= 1e12 "
            "UNION ALL SELECT 'score_overflow', Country_Code, Indicator_Code, Year FROM scored WHERE abs(cents) > 99999)",
        ),
        "publish_dashboard_views": (
            ["scores"],
            "SELECT 'scores_detailed_view' AS view_name, count(*) AS row_count FROM scores UNION ALL "
            "SELECT 'normalized_detail_view', count(*) FROM normalized",
        ),
        "normalized_scores_clamped": (
            ["long", "ctx"],
            "SELECT r.Indicator_Code, r.Country_Name, r.Country_Code, r.Year, CAST(r.Value AS DECIMAL(18,6)) AS Value, "
            "c.ESG_Category, CAST(c.mn AS DECIMAL(18,6)) AS Min_Value, CAST(c.mx AS DECIMAL(18,6)) AS Max_Value, "
            "c.Directionality, CAST(CAST(CASE WHEN r.Value IS NULL THEN NULL WHEN c.mn = c.mx THEN 5000 "
            "WHEN c.Directionality = 'Higher_Better' THEN CAST(floor(least(greatest((r.Value - c.mn) / (c.mx - c.mn) * 100, "
            "0.0), 100.0) * 100 + 0.5) AS BIGINT) WHEN c.Directionality = 'Lower_Better' THEN CAST(floor(least(greatest("
            "(c.mx - r.Value) / (c.mx - c.mn) * 100, 0.0), 100.0) * 100 + 0.5) AS BIGINT) END AS DECIMAL(18,2)) * 0.01 "
            "AS DECIMAL(5,2)) AS Normalized_Score FROM long r JOIN ctx c ON r.Indicator_Code = c.Indicator_Code "
            "WHERE r.Year >= 2000",
        ),
    }
)


CHAIN = ("stats", "ctx", "scored", "normalized", "means", "pm", "tiered", "scores")


def refreshed_scores_sql() -> str:
    """Scores recomputed over the revised panel; scores beyond +-999.99 are stored as NULL."""
    import re

    base = with_ctes(["revised", "lookup", "direction"], "")[len("WITH ") :].rstrip("\n")
    parts = []
    for name in CHAIN:
        text = CTES[name]
        for n in CHAIN:
            text = re.sub(rf"\b{n}\b", f"r_{n}", text)
        text = re.sub(r"\blong\b", "revised", text)
        if name == "normalized":
            kept = "CASE WHEN abs(cents) > 99999 THEN NULL ELSE cents END"
            text = text.replace("CAST(CAST(cents AS DECIMAL(18,2))", f"CAST(CAST({kept} AS DECIMAL(18,2))")
            text = text.replace("Normalized_Score, cents", f"Normalized_Score, {kept} AS cents")
        parts.append(text)
    return "WITH " + base + ",\n" + ",\n".join(parts) + f"\nSELECT {SCORE_COLS} FROM r_scores"


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named after the input tables."""
    out = {name: with_ctes(needs, body) for name, (needs, body) in STATEMENTS.items()}
    out["incremental_score_refresh"] = refreshed_scores_sql()
    out["stream_scores_refresh"] = refreshed_scores_sql()
    for name, sql in out.items():
        as_of = "TIMESTAMPTZ '2025-06-30 23:59:59+00'" if name == "panel_as_of" else "TIMESTAMPTZ '9999-12-31 00:00:00+00'"
        out[name] = sql.replace("{as_of}", as_of)
    return out
