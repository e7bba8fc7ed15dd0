-- Malformed data lines per delivered file.
SELECT file_name,
  CAST(count(*) FILTER (WHERE line_no > 1) AS BIGINT) AS data_lines,
  CAST(count(*) FILTER (WHERE line_no > 1 AND length(line) = 0) AS BIGINT) AS empty_lines,
  CAST(count(*) FILTER (WHERE line_no > 1 AND length(line) > 0 AND len(string_split(line, ',')) < 29) AS BIGINT) AS short_lines,
  CAST(count(*) FILTER (WHERE line_no > 1 AND length(line) > 0 AND len(string_split(line, ',')) > 29) AS BIGINT) AS long_lines,
  CAST(count(*) FILTER (WHERE line_no > 1 AND length(line) > 0 AND (COALESCE(length(string_split(line, ',')[4]) > 0 AND string_split(line, ',')[4] <> 'NA' AND (NOT regexp_full_match(string_split(line, ',')[4], '[+-]?[0-9]+') OR TRY_CAST(string_split(line, ',')[4] AS INTEGER) IS NULL), FALSE) OR COALESCE(length(string_split(line, ',')[10]) > 0 AND string_split(line, ',')[10] <> 'NA' AND (NOT regexp_full_match(string_split(line, ',')[10], '[+-]?[0-9]+') OR TRY_CAST(string_split(line, ',')[10] AS INTEGER) IS NULL), FALSE) OR COALESCE(length(string_split(line, ',')[13]) > 0 AND string_split(line, ',')[13] <> 'NA' AND (NOT regexp_full_match(string_split(line, ',')[13], '[+-]?[0-9]+') OR TRY_CAST(string_split(line, ',')[13] AS INTEGER) IS NULL), FALSE) OR COALESCE(length(string_split(line, ',')[15]) > 0 AND string_split(line, ',')[15] <> 'NA' AND (NOT regexp_full_match(string_split(line, ',')[15], '[+-]?[0-9]+') OR TRY_CAST(string_split(line, ',')[15] AS INTEGER) IS NULL), FALSE) OR COALESCE(length(string_split(line, ',')[16]) > 0 AND string_split(line, ',')[16] <> 'NA' AND (NOT regexp_full_match(string_split(line, ',')[16], '[+-]?[0-9]+') OR TRY_CAST(string_split(line, ',')[16] AS INTEGER) IS NULL), FALSE) OR COALESCE(length(string_split(line, ',')[19]) > 0 AND string_split(line, ',')[19] <> 'NA' AND (NOT regexp_full_match(string_split(line, ',')[19], '[+-]?[0-9]+') OR TRY_CAST(string_split(line, ',')[19] AS INTEGER) IS NULL), FALSE) OR COALESCE(length(string_split(line, ',')[20]) > 0 AND string_split(line, ',')[20] <> 'NA' AND (NOT regexp_full_match(string_split(line, ',')[20], '[+-]?[0-9]+') OR TRY_CAST(string_split(line, ',')[20] AS INTEGER) IS NULL), FALSE) OR COALESCE(length(string_split(line, ',')[21]) > 0 AND string_split(line, ',')[21] <> 'NA' AND NOT regexp_full_match(string_split(line, ',')[21], '[+-]?(NaN|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'), FALSE) OR COALESCE(length(string_split(line, ',')[22]) > 0 AND string_split(line, ',')[22] <> 'NA' AND (NOT regexp_full_match(string_split(line, ',')[22], '[+-]?[0-9]+') OR TRY_CAST(string_split(line, ',')[22] AS INTEGER) IS NULL), FALSE))) AS BIGINT) AS bad_numbers
FROM feed_lines
GROUP BY file_name
