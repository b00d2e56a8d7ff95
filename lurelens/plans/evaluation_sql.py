"""Expected-result SQL (DuckDB dialect) for the jobs over recorded classifier
outputs (view ``holdout_scores``) and sentiment logits (view
``sentiment_outputs``)."""

ACCURACY_SQL = """
SELECT run_id, model, count(*) AS rows,
       avg(CASE WHEN prediction = CAST(label AS DOUBLE) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM holdout_scores GROUP BY run_id, model
"""

AUROC_SQL = """
WITH s AS (SELECT run_id, model, label, score FROM holdout_scores),
pairs AS (
  SELECT p.run_id, p.model,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM s p JOIN s n ON p.run_id = n.run_id AND p.model = n.model AND p.label = 1 AND n.label <> 1
  GROUP BY p.run_id, p.model),
sizes AS (SELECT run_id, model, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
                 sum(CASE WHEN label <> 1 THEN 1 ELSE 0 END) AS neg
          FROM s GROUP BY run_id, model)
SELECT z.run_id, z.model,
       CASE WHEN z.pos > 0 AND z.neg > 0 THEN coalesce(p.wins, 0) / (z.pos * z.neg) END AS auroc
FROM sizes z LEFT JOIN pairs p USING (run_id, model)
"""

SELECT_BEST_SQL = f"""
WITH acc AS ({ACCURACY_SQL})
SELECT run_id,
       max(CASE WHEN model = 'logistic_regression' THEN accuracy END) AS logistic_accuracy,
       max(CASE WHEN model = 'random_forest' THEN accuracy END) AS forest_accuracy,
       CASE WHEN max(CASE WHEN model = 'random_forest' THEN accuracy END)
                 > max(CASE WHEN model = 'logistic_regression' THEN accuracy END)
            THEN 'random_forest' ELSE 'logistic_regression' END AS best_model
FROM acc GROUP BY run_id
"""

MODEL_COMPARISON_SQL = f"""
WITH acc AS ({ACCURACY_SQL}), area AS ({AUROC_SQL}), best AS ({SELECT_BEST_SQL})
SELECT a.run_id, a.model, a.accuracy, r.auroc, (a.model = b.best_model) AS is_best
FROM acc a JOIN area r USING (run_id, model) JOIN best b USING (run_id)
"""

VERDICT_SQL = "SELECT run_id, model, page_id, prediction <> 0.0 AS verdict FROM holdout_scores"

SENTIMENT_LABEL_SQL = """
SELECT fetch_id, model_version,
       CASE WHEN logits IS NULL OR logits[1] IS NULL OR logits[2] IS NULL THEN NULL
            WHEN logits[2] > logits[1] THEN 'Positive' ELSE 'Negative' END AS sentiment
FROM sentiment_outputs
"""

SENTIMENT_AGREEMENT_SQL = """
WITH l AS (SELECT fetch_id, model_version,
                  CASE WHEN logits[2] > logits[1] THEN 'Positive' ELSE 'Negative' END AS sentiment
           FROM sentiment_outputs
           WHERE logits IS NOT NULL AND logits[1] IS NOT NULL AND logits[2] IS NOT NULL)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS fetches,
       avg(CASE WHEN a.sentiment = b.sentiment THEN 1.0 ELSE 0.0 END) AS agreement
FROM l a JOIN l b ON a.fetch_id = b.fetch_id AND a.model_version < b.model_version
GROUP BY a.model_version, b.model_version
"""

CHOOSE_THRESHOLD_SQL = """
WITH g AS (SELECT run_id, model, count(*) FILTER (label = 1) AS pos,
                  count(*) FILTER (label = 1 AND prediction = 1) AS now_right, count(*) FILTER (prediction = 1) AS now_flagged
           FROM holdout_scores GROUP BY ALL),
s AS (SELECT DISTINCT run_id, model, score AS t FROM holdout_scores),
c AS (SELECT s.run_id, s.model, s.t, count(*) FILTER (h.label = 1) AS tp, count(*) AS flagged
      FROM s JOIN holdout_scores h ON s.run_id = h.run_id AND s.model = h.model AND h.score >= s.t GROUP BY ALL),
f AS (SELECT *, 2 * tp / (flagged + pos) AS f1 FROM c JOIN g USING (run_id, model)),
b AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY f1 DESC, t DESC) = 1)
SELECT run_id, model, CASE WHEN pos > 0 THEN t END AS threshold, CASE WHEN pos > 0 THEN tp / flagged END AS precision,
       CASE WHEN pos > 0 THEN tp / pos END AS recall, CASE WHEN pos > 0 THEN f1 END AS f1,
       CASE WHEN pos > 0 THEN 2 * now_right / (now_flagged + pos) END AS current_f1
FROM b
"""

LABEL_REVIEW_LIST_SQL = """
WITH w AS (SELECT page_id, min(label) AS label, count(DISTINCT run_id) AS runs, avg(score) AS mean_score
           FROM holdout_scores GROUP BY page_id HAVING bool_and(prediction <> label))
SELECT DISTINCT page_id, text, w.label, runs, mean_score FROM labeled_texts JOIN w USING (page_id)
"""
