-- ASCII white space and the ASCII capitals.
SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blanks,
       'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals
