-- Each claim's source and assumption ids as clean sorted sets.
SELECT claim_id,
       LIST_SORT(LIST_DISTINCT(LIST_FILTER(LIST_TRANSFORM(STRING_SPLIT(COALESCE(source_ids, ''), ';'),
           lambda x: REGEXP_REPLACE(x, '^\s+|\s+$', '', 'g')), lambda x: LENGTH(x) > 0))) AS source_set,
       LIST_SORT(LIST_DISTINCT(LIST_FILTER(LIST_TRANSFORM(STRING_SPLIT(COALESCE(assumption_ids, ''), ';'),
           lambda x: REGEXP_REPLACE(x, '^\s+|\s+$', '', 'g')), lambda x: LENGTH(x) > 0))) AS assumption_set
FROM evidence_claims
