-- The failure rate per reading and range.
SELECT
    bin.feature,
    bin_index,
    bin_lo,
    bin_hi,
    bin_label,
    count(result) AS total,
    count(*) FILTER (result = 'FAIL') AS failures,
    round_even(failures / nullif(total, 0) * 100 * 100, 0) / 100 AS failure_rate_pct
FROM reading_bins AS bin
LEFT JOIN clean_readings AS reading ON reading.feature = bin.feature AND value > bin_lo AND value <= bin_hi
GROUP BY bin.feature, bin_index, bin_lo, bin_hi, bin_label
