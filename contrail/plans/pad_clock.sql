-- Clock texts padded or cut to four characters.
SELECT record_id, lpad(DepTime, 4, '0') AS DepTime, lpad(CRSDepTime, 4, '0') AS CRSDepTime, lpad(CRSArrTime, 4, '0') AS CRSArrTime FROM flight_records
