"""DuckDB SQL equivalents of the ``customers`` plans."""


def _null_if_blank(expr: str) -> str:
    return f"CASE WHEN trim({expr}, ' ') <> '' THEN {expr} END"


_CUTOFF = "TIMESTAMPTZ '2025-04-07 00:00:00+00'"

WITH_RESOLVED = """
WITH entities AS (
    SELECT *, le_id::VARCHAR AS le_key, regexp_extract(duns_lineage, '[0-9]+') AS top_duns FROM legal_entities),
labels AS (
    SELECT DISTINCT marketing_primary_segment_code AS segment_code, marketing_primary_segment FROM hierarchy_details),
paired AS (
    SELECT p.*, duns, top_duns, gu_duns_number, cus_seg
    FROM business_profiles p LEFT JOIN entities ON cust_id = le_key LEFT JOIN named_accounts ON cust_id = naspl),
resolved AS (
    SELECT cust_id, cust_id_type, coalesce(duns, hq_duns) AS hq_duns,
           coalesce(gu_duns_number, top_duns, gu_duns) AS gu_duns, rev_profile,
           coalesce(cus_seg, pre_seg_cd) AS segment_code, marketing_primary_segment, loaded_at
    FROM paired LEFT JOIN labels ON coalesce(cus_seg, pre_seg_cd) = labels.segment_code)"""

_WITH_MASTER = f"""{WITH_RESOLVED},
offers AS (
    SELECT * FROM (
        SELECT naspl AS cust_id, 1 AS source_no, 'gu_duns' AS attribute_name, gu_duns_number AS offer, loaded_at
        FROM named_accounts
        UNION ALL SELECT naspl, 1, 'segment_code', cus_seg, loaded_at FROM named_accounts
        UNION ALL SELECT le_key, 2, 'hq_duns', duns, loaded_at FROM entities
        UNION ALL SELECT le_key, 2, 'gu_duns', top_duns, loaded_at FROM entities
        UNION ALL SELECT le_key, 2, 'country', entity_country, loaded_at FROM entities
        UNION ALL SELECT cust_id, 3, 'hq_duns', hq_duns, loaded_at FROM business_profiles
        UNION ALL SELECT cust_id, 3, 'gu_duns', gu_duns, loaded_at FROM business_profiles
        UNION ALL SELECT cust_id, 3, 'segment_code', pre_seg_cd, loaded_at FROM business_profiles)
    WHERE trim(offer, ' ') <> ''),
winners AS (
    SELECT * FROM offers
    QUALIFY row_number() OVER (PARTITION BY cust_id, attribute_name ORDER BY source_no, loaded_at DESC, offer) = 1),
totals AS (
    SELECT cust_id, count(*) AS profile_rows, coalesce(sum(rev_profile), 0)::DECIMAL(24, 2) AS revenue
    FROM business_profiles WHERE cust_id IS NOT NULL GROUP BY ALL),
master AS (
    SELECT cust_id, profile_rows, revenue,
           min(offer) FILTER (attribute_name = 'hq_duns') AS hq_duns,
           min(offer) FILTER (attribute_name = 'gu_duns') AS gu_duns,
           min(offer) FILTER (attribute_name = 'segment_code') AS segment_code,
           min(offer) FILTER (attribute_name = 'country') AS country
    FROM totals LEFT JOIN winners USING (cust_id) GROUP BY ALL)"""

_MOST_FREQUENT_LABELS = """
    SELECT segment_code, first(wording ORDER BY uses DESC, wording) AS marketing_primary_segment
    FROM (SELECT marketing_primary_segment_code AS segment_code, marketing_primary_segment AS wording, count(*) AS uses
          FROM hierarchy_details GROUP BY ALL)
    WHERE wording IS NOT NULL GROUP BY segment_code"""

_WITH_ANCESTORS = """
WITH RECURSIVE owners AS (
    SELECT duns, min([run FOR run IN regexp_extract_all(duns_lineage, '[0-9]+') IF run <> duns][-1]) AS parent_duns
    FROM legal_entities WHERE trim(duns, ' ') <> '' GROUP BY duns),
ancestors AS (
    SELECT duns, duns AS ancestor FROM owners
    UNION
    SELECT a.duns, o.parent_duns FROM ancestors a JOIN owners o ON a.ancestor = o.duns
    WHERE o.parent_duns IS NOT NULL)"""

CUSTOMER_HIERARCHY_RESOLUTION = (
    f"{WITH_RESOLVED} SELECT * EXCLUDE (loaded_at) FROM resolved"
)

CUSTOMER_HIERARCHY_BLANK_FALLBACK = f"""{WITH_RESOLVED}
SELECT * FROM (
    SELECT cust_id, cust_id_type, coalesce({_null_if_blank("duns")}, {_null_if_blank("hq_duns")}) AS hq_duns,
           coalesce({_null_if_blank("gu_duns_number")}, {_null_if_blank("top_duns")}, {_null_if_blank("gu_duns")}) AS gu_duns,
           rev_profile, coalesce({_null_if_blank("cus_seg")}, {_null_if_blank("pre_seg_cd")}) AS segment_code
    FROM paired)
LEFT JOIN labels USING (segment_code)"""

CUSTOMER_HIERARCHY_REFRESH = f"""{WITH_RESOLVED},
touched AS (
    SELECT cust_id FROM business_profiles WHERE loaded_at >= {_CUTOFF}
    UNION SELECT le_key FROM entities WHERE loaded_at >= {_CUTOFF} AND le_key IS NOT NULL
    UNION SELECT naspl FROM named_accounts WHERE loaded_at >= {_CUTOFF} AND naspl IS NOT NULL)
SELECT * EXCLUDE (loaded_at),
       EXISTS (SELECT 1 FROM touched t WHERE t.cust_id IS NOT DISTINCT FROM r.cust_id) AS refreshed
FROM resolved r"""

CUSTOMER_MASTER = f"""{_WITH_MASTER}
SELECT cust_id, hq_duns, gu_duns, segment_code, marketing_primary_segment, profile_rows, revenue
FROM master LEFT JOIN ({_MOST_FREQUENT_LABELS}) USING (segment_code)"""

PARENT_REVENUE_ROLLUP = f"""{_WITH_MASTER}
SELECT gu_duns, count(*) AS customer_count, sum(profile_rows)::BIGINT AS profile_rows,
       sum(revenue)::DECIMAL(24, 2) AS revenue, rank() OVER (ORDER BY sum(revenue) DESC) AS revenue_rank
FROM master WHERE gu_duns IS NOT NULL GROUP BY gu_duns"""

SEGMENT_COUNTRY_REVENUE = f"""{_WITH_MASTER}
SELECT total_level, segment_code, country, count(*) AS customer_count, sum(revenue)::DECIMAL(24, 2) AS revenue
FROM (
    SELECT 'segment_country' AS total_level, segment_code, country, revenue FROM master
    UNION ALL SELECT 'segment', segment_code, NULL, revenue FROM master
    UNION ALL SELECT 'country', NULL, country, revenue FROM master
    UNION ALL SELECT 'all', NULL, NULL, revenue FROM master)
GROUP BY ALL"""

CUSTOMER_JOIN_FANOUT = f"""{_WITH_MASTER},
multiplied AS (
    SELECT cust_id, count(*) AS resolved_rows, coalesce(sum(rev_profile), 0) AS counted FROM paired GROUP BY ALL)
SELECT cust_id, profile_rows, coalesce(e.n, 0) AS entity_rows, coalesce(a.n, 0) AS account_rows, resolved_rows,
       (counted - revenue)::DECIMAL(24, 2) AS excess_revenue
FROM totals JOIN multiplied USING (cust_id)
LEFT JOIN (SELECT le_key, count(*) AS n FROM entities GROUP BY ALL) e ON cust_id = le_key
LEFT JOIN (SELECT naspl, count(*) AS n FROM named_accounts GROUP BY ALL) a ON cust_id = naspl
WHERE e.n > 1 OR a.n > 1"""

CUSTOMER_ORPHAN_KEYS = """
WITH orphans AS (
    SELECT source_name, source_key, count(*) AS row_count
    FROM (SELECT 'entity' AS source_name, le_id::VARCHAR AS source_key FROM legal_entities
          UNION ALL SELECT 'account', naspl FROM named_accounts)
    ANTI JOIN business_profiles ON source_key = cust_id
    WHERE source_key IS NOT NULL GROUP BY ALL)
SELECT source_name, source_key, row_count, min(cust_id) AS near_cust_id
FROM orphans LEFT JOIN business_profiles
  ON nullif(ltrim(trim(source_key, ' '), '0'), '') = ltrim(trim(cust_id, ' '), '0')
GROUP BY ALL"""

CUSTOMER_SOURCE_CONFLICTS = f"""{_WITH_MASTER},
claims AS (SELECT DISTINCT cust_id, attribute_name, source_no, offer FROM offers SEMI JOIN totals USING (cust_id)),
disputed AS (
    SELECT cust_id, attribute_name FROM claims a JOIN claims b USING (cust_id, attribute_name)
    WHERE a.source_no < 3 AND a.source_no < b.source_no AND a.offer <> b.offer)
SELECT cust_id, attribute_name, count(DISTINCT offer) AS value_count,
       min(offer) FILTER (source_no = 3) AS profile_value, min(offer) FILTER (source_no = 2) AS entity_value,
       min(offer) FILTER (source_no = 1) AS account_value
FROM claims SEMI JOIN disputed USING (cust_id, attribute_name) GROUP BY ALL"""

CUSTOMER_SOURCE_PROVENANCE = f"""{WITH_RESOLVED},
candidates AS (
    SELECT 'gu_duns' AS attribute_name, gu_duns_number AS a, top_duns AS e, gu_duns AS p FROM paired
    UNION ALL SELECT 'hq_duns', NULL, duns, hq_duns FROM paired
    UNION ALL SELECT 'segment_code', cus_seg, NULL, pre_seg_cd FROM paired)
SELECT attribute_name,
       CASE WHEN a IS NOT NULL THEN 'account' WHEN e IS NOT NULL THEN 'entity'
            WHEN p IS NOT NULL THEN 'profile' ELSE 'none' END AS source_name,
       count(*) AS row_count, count(*) FILTER (trim(coalesce(a, e, p), ' ') = '') AS blank_count,
       count(*) FILTER (trim(coalesce(a, e, p), ' ') = '' AND trim(concat(a, e, p), ' ') <> '') AS blocked_count
FROM candidates GROUP BY ALL"""

SEGMENT_LABEL_PAIRS = f"{WITH_RESOLVED} SELECT * FROM labels"

SEGMENT_CODE_AUDIT = f"""
WITH uses AS (
    SELECT 'detail' AS used_by, marketing_primary_segment_code AS segment_code, [marketing_primary_segment] AS wording
    FROM hierarchy_details
    UNION ALL SELECT 'profile', pre_seg_cd, NULL FROM business_profiles
    UNION ALL SELECT 'account', cus_seg, NULL FROM named_accounts),
counted AS (
    SELECT segment_code, count(*) FILTER (used_by = 'detail') AS detail_rows,
           count(*) FILTER (used_by = 'profile') AS profile_rows,
           count(*) FILTER (used_by = 'account') AS account_rows, count(DISTINCT wording) AS label_count
    FROM uses WHERE segment_code IS NOT NULL GROUP BY ALL)
SELECT counted.*, marketing_primary_segment AS main_label,
       CASE WHEN marketing_primary_segment IS NULL THEN 'unlabelled' WHEN label_count > 1 THEN 'ambiguous'
            WHEN profile_rows + account_rows = 0 THEN 'unused' ELSE 'ok' END AS status
FROM counted LEFT JOIN ({_MOST_FREQUENT_LABELS}) USING (segment_code)"""

ENTITY_LINEAGE_LEVELS = """
WITH lineages AS (
    SELECT DISTINCT le_id, duns_lineage, regexp_extract_all(coalesce(duns_lineage, ''), '[0-9]+') AS runs
    FROM legal_entities)
SELECT le_id, duns_lineage, unnest(range(len(runs)))::INTEGER AS level_no, unnest(runs) AS level_duns,
       len(runs)::INTEGER AS level_count
FROM lineages
UNION ALL SELECT le_id, duns_lineage, NULL, NULL, 0 FROM lineages WHERE len(runs) = 0"""

ENTITY_ULTIMATE_PARENT = f"""{_WITH_ANCESTORS},
chains AS (
    SELECT a.duns, min(ancestor) FILTER (o.parent_duns IS NULL) AS top_duns, count(*) - 1 AS steps
    FROM ancestors a LEFT JOIN owners o ON a.ancestor = o.duns GROUP BY ALL)
SELECT duns, parent_duns, top_duns, CASE WHEN top_duns IS NOT NULL THEN steps::INTEGER END AS depth,
       top_duns IS NULL AS is_circular
FROM owners JOIN chains USING (duns)"""

ENTITY_SUBTREE_REVENUE = f"""{_WITH_ANCESTORS},
earned AS (SELECT hq_duns AS duns, sum(rev_profile) AS revenue FROM business_profiles GROUP BY ALL)
SELECT ancestor AS duns, coalesce(sum(revenue) FILTER (a.duns = ancestor), 0)::DECIMAL(24, 2) AS own_revenue,
       count(*) AS group_size, coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS group_revenue
FROM ancestors a LEFT JOIN earned USING (duns) WHERE ancestor IN (SELECT duns FROM owners) GROUP BY ancestor"""

CORPORATE_FAMILIES = f"""
WITH RECURSIVE claims AS (
    SELECT {_null_if_blank("hq_duns")} AS a, {_null_if_blank("gu_duns")} AS b FROM business_profiles
    UNION SELECT {_null_if_blank("duns")}, nullif(regexp_extract(duns_lineage, '[0-9]+'), '') FROM legal_entities),
links AS (SELECT a, b FROM claims UNION SELECT b, a FROM claims),
reached (duns, family_id) USING KEY (duns) AS (
    SELECT DISTINCT a, a FROM links WHERE a IS NOT NULL
    UNION ALL
    SELECT l.b, min(r.family_id) FROM reached r JOIN links l ON r.duns = l.a
    JOIN recurring.reached known ON known.duns = l.b AND r.family_id < known.family_id GROUP BY l.b)
SELECT duns, family_id, count(*) OVER (PARTITION BY family_id) AS family_size FROM reached"""
