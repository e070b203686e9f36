-- Each report line counts some classes among some others.
-- uses: classified_brands
SELECT classification, count(*) FILTER (contains(counted, class)) AS value,
       count(*) FILTER (contains(among, class)) AS total, value / nullif(total, 0) AS percentage
FROM (VALUES ('TP', 'TP', 'TP TN FP FN'), ('TN', 'TN', 'TP TN FP FN'),
             ('FP', 'FP', 'TP TN FP FN'), ('FN', 'FN', 'TP TN FP FN'),
             ('TPR', 'TP', 'TP FN'), ('FNR', 'FN', 'TP FN'),
             ('TNR', 'TN', 'TN FP'), ('FPR', 'FP', 'TN FP'),
             ('Precision-Good', 'TP', 'TP FP'), ('Failure-Bad', 'FP', 'TP FP'),
             ('Precision-Bad', 'TN', 'TN FN'), ('Failure-Good', 'FN', 'TN FN'),
             ('Overall Accuracy Rate', 'TP TN', 'TP TN FP FN'),
             ('Overall Error Rate', 'FP FN', 'TP TN FP FN')) AS line(classification, counted, among)
LEFT JOIN classified_brands ON true
GROUP BY classification
