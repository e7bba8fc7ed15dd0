-- Typed rows of every non-empty data line of every delivered file.
SELECT file_name, line_no,
  CASE WHEN length(string_split(line, ',')[1]) > 0 THEN string_split(line, ',')[1] END AS Year,
  CASE WHEN length(string_split(line, ',')[2]) > 0 THEN string_split(line, ',')[2] END AS Month,
  CASE WHEN length(string_split(line, ',')[3]) > 0 THEN string_split(line, ',')[3] END AS DayofMonth,
  CASE WHEN regexp_full_match(string_split(line, ',')[4], '[+-]?[0-9]+') THEN TRY_CAST(string_split(line, ',')[4] AS INTEGER) END AS DayofWeek,
  CASE WHEN length(string_split(line, ',')[5]) > 0 THEN string_split(line, ',')[5] END AS DepTime,
  CASE WHEN length(string_split(line, ',')[6]) > 0 THEN string_split(line, ',')[6] END AS CRSDepTime,
  CASE WHEN length(string_split(line, ',')[7]) > 0 THEN string_split(line, ',')[7] END AS ArrTime,
  CASE WHEN length(string_split(line, ',')[8]) > 0 THEN string_split(line, ',')[8] END AS CRSArrTime,
  CASE WHEN length(string_split(line, ',')[9]) > 0 THEN string_split(line, ',')[9] END AS UniqueCarrier,
  CASE WHEN regexp_full_match(string_split(line, ',')[10], '[+-]?[0-9]+') THEN TRY_CAST(string_split(line, ',')[10] AS INTEGER) END AS FlightNum,
  CASE WHEN length(string_split(line, ',')[11]) > 0 THEN string_split(line, ',')[11] END AS TailNum,
  CASE WHEN length(string_split(line, ',')[12]) > 0 THEN string_split(line, ',')[12] END AS ActualElapsedTime,
  CASE WHEN regexp_full_match(string_split(line, ',')[13], '[+-]?[0-9]+') THEN TRY_CAST(string_split(line, ',')[13] AS INTEGER) END AS CRSElapsedTime,
  CASE WHEN length(string_split(line, ',')[14]) > 0 THEN string_split(line, ',')[14] END AS AirTime,
  CASE WHEN regexp_full_match(string_split(line, ',')[15], '[+-]?[0-9]+') THEN TRY_CAST(string_split(line, ',')[15] AS INTEGER) END AS ArrDelay,
  CASE WHEN regexp_full_match(string_split(line, ',')[16], '[+-]?[0-9]+') THEN TRY_CAST(string_split(line, ',')[16] AS INTEGER) END AS DepDelay,
  CASE WHEN length(string_split(line, ',')[17]) > 0 THEN string_split(line, ',')[17] END AS Origin,
  CASE WHEN length(string_split(line, ',')[18]) > 0 THEN string_split(line, ',')[18] END AS Dest,
  CASE WHEN regexp_full_match(string_split(line, ',')[19], '[+-]?[0-9]+') THEN TRY_CAST(string_split(line, ',')[19] AS INTEGER) END AS Distance,
  CASE WHEN regexp_full_match(string_split(line, ',')[20], '[+-]?[0-9]+') THEN TRY_CAST(string_split(line, ',')[20] AS INTEGER) END AS TaxiIn,
  CASE WHEN regexp_full_match(string_split(line, ',')[21], '[+-]?(NaN|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN TRY_CAST(string_split(line, ',')[21] AS DOUBLE) END AS TaxiOut,
  CASE WHEN regexp_full_match(string_split(line, ',')[22], '[+-]?[0-9]+') THEN TRY_CAST(string_split(line, ',')[22] AS INTEGER) END AS Cancelled,
  CASE WHEN length(string_split(line, ',')[23]) > 0 THEN string_split(line, ',')[23] END AS CancellationCode,
  CASE WHEN length(string_split(line, ',')[24]) > 0 THEN string_split(line, ',')[24] END AS Diverted,
  CASE WHEN length(string_split(line, ',')[25]) > 0 THEN string_split(line, ',')[25] END AS CarrierDelay,
  CASE WHEN length(string_split(line, ',')[26]) > 0 THEN string_split(line, ',')[26] END AS WeatherDelay,
  CASE WHEN length(string_split(line, ',')[27]) > 0 THEN string_split(line, ',')[27] END AS NASDelay,
  CASE WHEN length(string_split(line, ',')[28]) > 0 THEN string_split(line, ',')[28] END AS SecurityDelay,
  CASE WHEN length(string_split(line, ',')[29]) > 0 THEN string_split(line, ',')[29] END AS LateAircraftDelay
FROM feed_lines
WHERE line_no > 1 AND length(line) > 0
