-- A station for each distinct sensor that it lists.
SELECT DISTINCT * FROM ${listings}
