-- Violations found in the research ledgers.
WITH claims AS (
    SELECT claim_id, LIST_SORT(LIST_DISTINCT(LIST_FILTER(LIST_TRANSFORM(STRING_SPLIT(COALESCE(source_ids, ''), ';'), lambda x: REGEXP_REPLACE(x, '^\s+|\s+$', '', 'g')), lambda x: LENGTH(x) > 0))) AS s, LIST_SORT(LIST_DISTINCT(LIST_FILTER(LIST_TRANSFORM(STRING_SPLIT(COALESCE(assumption_ids, ''), ';'), lambda x: REGEXP_REPLACE(x, '^\s+|\s+$', '', 'g')), lambda x: LENGTH(x) > 0))) AS a FROM evidence_claims
), keys AS (
    SELECT 'evidence_sources' AS tbl, source_id AS k FROM evidence_sources
    UNION ALL SELECT 'evidence_claims', claim_id FROM evidence_claims
    UNION ALL SELECT 'evidence_contradictions', contradiction_id FROM evidence_contradictions
    UNION ALL SELECT 'evidence_gaps', gap_id FROM evidence_gaps
), src AS (SELECT DISTINCT source_id FROM evidence_sources WHERE source_id IS NOT NULL),
asm AS (SELECT DISTINCT assumption_id FROM evidence_assumptions WHERE assumption_id IS NOT NULL),
unknown_s AS (
    SELECT claim_id, s, LIST_SORT(LIST_DISTINCT(LIST(x))) AS ids FROM (SELECT claim_id, s, UNNEST(s) AS x FROM claims) u
    WHERE x NOT IN (SELECT source_id FROM src) GROUP BY claim_id, s
), unknown_a AS (
    SELECT claim_id, a, LIST_SORT(LIST_DISTINCT(LIST(x))) AS ids FROM (SELECT claim_id, a, UNNEST(a) AS x FROM claims) u
    WHERE x NOT IN (SELECT assumption_id FROM asm) GROUP BY claim_id, a
), counts AS (
    SELECT 'evidence_contradictions' AS tbl, 6 AS e, (SELECT COUNT(*) FROM evidence_contradictions) AS n
    UNION ALL SELECT 'evidence_gaps', 14, (SELECT COUNT(*) FROM evidence_gaps)
    UNION ALL SELECT 'evidence_assumptions', 7, (SELECT COUNT(*) FROM evidence_assumptions)
)
SELECT DISTINCT * FROM (
    SELECT 'null_key' AS check_name, tbl, CAST(NULL AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS detail FROM keys WHERE k IS NULL
    UNION ALL SELECT 'duplicate_key', tbl, k, CAST(COUNT(*) AS VARCHAR) FROM keys WHERE k IS NOT NULL GROUP BY tbl, k HAVING COUNT(*) > 1
    UNION ALL SELECT 'unsupported', 'evidence_claims', claim_id, NULL FROM claims WHERE LEN(s) = 0 AND LEN(a) = 0
    UNION ALL SELECT 'unknown_source', 'evidence_claims', claim_id, ARRAY_TO_STRING(ids, ';') FROM unknown_s
    UNION ALL SELECT 'unknown_assumption', 'evidence_claims', claim_id, ARRAY_TO_STRING(ids, ';') FROM unknown_a
    UNION ALL SELECT 'blank_url', 'evidence_sources', source_id, NULL FROM evidence_sources
        WHERE url IS NULL OR LENGTH(REGEXP_REPLACE(url, '^\s+|\s+$', '', 'g')) = 0
    UNION ALL SELECT 'count_mismatch', tbl, NULL, 'expected=' || e || ' actual=' || n FROM counts WHERE n <> e
)
