-- The ranges in which rates are reported.
SELECT *, '(' || lo || ', ' || hi || ']' AS bin_label, lo::DOUBLE AS bin_lo, hi::DOUBLE AS bin_hi
FROM (
    SELECT feature, unnest(range(len(edges) - 1))::INT AS bin_index, unnest(edges[:-2]) lo, unnest(edges[2:]) hi
    FROM (VALUES
        ('temperature', split('20 30 40 50 60 70 80 90 100 110 120', ' ')),
        ('voltage', split('0.7 0.8 0.9 1.0 1.1 1.2 1.3 1.4 1.5', ' ')),
        ('execution_time', split('0 50 100 150 200 250 300 350', ' '))
    ) AS features (feature, edges)
)
