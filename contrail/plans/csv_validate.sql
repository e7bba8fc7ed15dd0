-- Header status and data-line count of each delivered file.
SELECT file_name,
  CASE WHEN COALESCE(lower(max(line) FILTER (WHERE line_no = 1)) = 'year,month,dayofmonth,dayofweek,deptime,crsdeptime,arrtime,crsarrtime,uniquecarrier,flightnum,tailnum,actualelapsedtime,crselapsedtime,airtime,arrdelay,depdelay,origin,dest,distance,taxiin,taxiout,cancelled,cancellationcode,diverted,carrierdelay,weatherdelay,nasdelay,securitydelay,lateaircraftdelay', FALSE) = FALSE THEN 'schema_mismatch'
       WHEN count(*) FILTER (WHERE line_no > 1 AND length(line) > 0) = 0 THEN 'empty'
       ELSE 'ok' END AS status,
  CAST(count(*) FILTER (WHERE line_no > 1 AND length(line) > 0) AS BIGINT) AS data_lines
FROM feed_lines
GROUP BY file_name
