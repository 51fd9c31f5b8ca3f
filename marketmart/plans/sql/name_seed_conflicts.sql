-- Seed rows that will mis-join or fan out, with their issues in order.
SELECT full_name, abbreviation, list_filter([
    CASE WHEN count(*) OVER (PARTITION BY abbreviation) > 1 THEN 'duplicate_code' END,
    CASE WHEN abbreviation <> upper(regexp_replace(abbreviation, '^\s+|\s+$', '', 'g')) THEN 'case_or_space' END,
    CASE WHEN regexp_matches(abbreviation, '[^\x00-\x7F]') THEN 'non_ascii_code' END,
    CASE WHEN full_name IS NULL THEN 'null_name' END,
    CASE WHEN regexp_matches(full_name, '^\s|\s$') THEN 'untrimmed_name' END
], lambda x: x IS NOT NULL) AS issues
FROM name_mapping
QUALIFY len(issues) > 0
