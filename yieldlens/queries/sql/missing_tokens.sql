-- The texts that mean null, as one list.
SELECT [
    '', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
] AS tokens
