"""Statistics and models over the labelled training points.

Features are ``features[i]`` (0-based); 0-3 are categorical with 4, 4, 3 and 3
values, 4-11 continuous. Held-out rows are point_id % 10 < 3 unless a job
says otherwise. Models are pyspark.ml estimators; everything they need from
the data is computed by distributed passes.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassifier)
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagekit.operators import ml
from usagekit.operators.stats import (chi_square_independence, column_summary, correlation, correlation_matrix,
                                      kernel_density, ks_normal)
from usagekit.session import new_work_dir
from usagekit.sources.tables import read_table

N_FEATURES = 12
CATEGORICAL = {0: 4, 1: 4, 2: 3, 3: 3}
SEED = 42


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_points")


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _points(spark, tables_dir).where("label IS NOT NULL")


def _split(spark: SparkSession, tables_dir: str, categorical: bool = False) -> tuple[DataFrame, DataFrame]:
    pts = ml.with_vector(_labelled(spark, tables_dir), categorical=CATEGORICAL if categorical else None,
                         size=N_FEATURES)
    pts = ml.holdout_split(pts)
    return pts.where("subset = 'train'"), pts.where("subset = 'test'")


def _features(i: int):
    return ml.feature(i)


# ------------------------------------------------------------ preparation


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled point's subset: 'test' when point_id % 10 < 3, else 'train'."""
    return ml.holdout_split(_labelled(spark, tables_dir)).select("point_id", "subset")


def interaction_features(spark: SparkSession, tables_dir: str, a: int = 4, b: int = 5) -> DataFrame:
    """Two features and their product as one vector per point."""
    return ml.interaction(_points(spark, tables_dir), _features(a), _features(b)).select("point_id", "label", "x")


def _scaler() -> StandardScaler:
    return StandardScaler(inputCol="vec", outputCol="scaled_vec", withMean=True, withStd=True)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero mean, unit sample deviation per feature (a zero deviation scales to 0)."""
    pts = ml.with_vector(_points(spark, tables_dir))
    model = _scaler().fit(pts)
    return model.transform(pts).select("point_id", "label", vector_to_array("scaled_vec").alias("scaled"))


def balance_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled points repeated so both classes weigh about the same."""
    return ml.balance_classes(_labelled(spark, tables_dir)).select("point_id", F.col("copy").cast("int"), "label")


def pca_projection(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Standardized features projected on their first k principal components."""
    pts = ml.with_vector(_points(spark, tables_dir))
    scaled = _scaler().fit(pts).transform(pts)
    model = PCA(k=k, inputCol="scaled_vec", outputCol="pc_vec").fit(scaled)
    return model.transform(scaled).select("point_id", vector_to_array("pc_vec").alias("pc"))


# ------------------------------------------------------------ models


def multiclass_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-class logistic regression of class_label, scored on held-out points."""
    train, test = _split(spark, tables_dir)
    lr = LogisticRegression(featuresCol="vec", labelCol="class_label", family="multinomial",
                            maxIter=200, regParam=0.001)
    model = lr.fit(train)
    return model.transform(test).select("point_id", "class_label", "prediction")


def binary_logistic_estimator() -> LogisticRegression:
    """L2 penalty 0.4 with an intercept on standardized features."""
    return LogisticRegression(featuresCol="vec", labelCol="label", regParam=0.4, elasticNetParam=0.0,
                              fitIntercept=True, standardization=True, maxIter=200)


def _probability_of_one(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


def binary_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic regression of the label, probabilities on held-out points."""
    train, test = _split(spark, tables_dir)
    model = binary_logistic_estimator().fit(train)
    return model.transform(test).select("point_id", "label", _probability_of_one().alias("probability"),
                                        "prediction")


def binary_logistic_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted weights (one row per feature) and the intercept (feature = -1)."""
    train, _ = _split(spark, tables_dir)
    model = binary_logistic_estimator().fit(train)
    rows = [(i, float(w)) for i, w in enumerate(model.coefficients.toArray())] + [(-1, float(model.intercept))]
    return spark.createDataFrame(rows, "feature INT, weight DOUBLE")


def decision_tree_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy decision tree (depth 5, categorical features 0-3) on held-out points."""
    train, test = _split(spark, tables_dir, categorical=True)
    tree = DecisionTreeClassifier(featuresCol="vec", labelCol="label", impurity="entropy", maxDepth=5,
                                  maxBins=32, seed=SEED)
    model = tree.fit(train)
    return model.transform(test).select("point_id", "label", "prediction")


def decision_tree_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned tree in numbered lines (their number is bounded by the depth, not the data)."""
    train, _ = _split(spark, tables_dir, categorical=True)
    tree = DecisionTreeClassifier(featuresCol="vec", labelCol="label", impurity="entropy", maxDepth=5,
                                  maxBins=32, seed=SEED)
    lines = tree.fit(train).toDebugString.rstrip().split("\n")
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no INT, line STRING")


def forest_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest of 3 entropy trees (depth 3) on held-out points."""
    train, test = _split(spark, tables_dir, categorical=True)
    rf = RandomForestClassifier(featuresCol="vec", labelCol="label", numTrees=3, impurity="entropy",
                                maxDepth=3, maxBins=32, seed=SEED)
    return rf.fit(train).transform(test).select("point_id", "label", "prediction")


def forest_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest regression (3 trees, depth 2) of the label on held-out points."""
    train, test = _split(spark, tables_dir)
    rf = RandomForestRegressor(featuresCol="vec", labelCol="label", numTrees=3, impurity="variance",
                               maxDepth=2, maxBins=32, seed=SEED)
    return rf.fit(train).transform(test).select("point_id", "label", F.col("prediction").alias("score"))


# ------------------------------------------------------------ votes and metrics


def _votes(spark: SparkSession, tables_dir: str, threshold: float = 0.6) -> DataFrame:
    pts = _points(spark, tables_dir)
    v1 = ml.vote(ml.sigmoid(_features(4)), threshold)
    v2 = ml.vote(ml.sigmoid(_features(5)), threshold)
    return pts.select("point_id", "label", v1.alias("vote1"), v2.alias("vote2")) \
        .withColumn("vote", ml.agreement(F.col("vote1"), F.col("vote2")))


def agreement_vote(spark: SparkSession, tables_dir: str, threshold: float = 0.6) -> DataFrame:
    """Votes of two stand-in scores and their abstaining agreement."""
    return _votes(spark, tables_dir, threshold).select("point_id", "vote1", "vote2", "vote")


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, error and micro-averaged precision, recall and F-measure."""
    pts = _labelled(spark, tables_dir).withColumn("prediction", F.when(_features(4) > 0, 1.0).otherwise(0.0))
    return ml.classification_summary(pts, "label", "prediction")


def class_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision and recall of the agreement votes."""
    votes = _votes(spark, tables_dir).where("label IS NOT NULL")
    votes = votes.withColumn("truth", F.when(F.col("label") == 1, 1).otherwise(-1))
    return ml.class_precision_recall(votes, "truth", "vote")


def saved_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, score, save, reload in a new session and score again; both predictions side by side."""
    train, test = _split(spark, tables_dir)
    model = binary_logistic_estimator().fit(train)
    before = model.transform(test).select("point_id", "label", F.col("prediction").alias("prediction_saved"))
    path = os.path.join(new_work_dir(spark, "binary-logistic"), "model")
    model.write().overwrite().save(path)
    other = spark.newSession()
    loaded = LogisticRegressionModel.read().session(other).load(path)
    test2 = ml.holdout_split(ml.with_vector(other.read.parquet(*_paths(spark, tables_dir)).where("label IS NOT NULL")))
    after = loaded.transform(test2.where("subset = 'test'")).select(
        "point_id", F.col("prediction").alias("prediction_loaded"))
    return before.join(after, "point_id")


def _paths(spark: SparkSession, tables_dir: str) -> list[str]:
    from usagekit.sources.tables import table_path
    return [table_path(tables_dir, "labelled_points")]


def direction_ensemble_fit(train: DataFrame, k: int = 5) -> PipelineModel:
    """Scale, balance, project on k components fitted on the balanced rows, and fit both models.

    Returns one PipelineModel of (scaler, PCA, logistic, forest) applied in
    that order; balancing shapes only the training set.
    """
    scaler = _scaler().fit(train)
    scaled = scaler.transform(train)
    balanced = ml.balance_classes(scaled)
    pca = PCA(k=k, inputCol="scaled_vec", outputCol="pc_vec").fit(balanced)
    projected = pca.transform(balanced)
    lr = LogisticRegression(featuresCol="pc_vec", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                            fitIntercept=True, probabilityCol="lr_probability", predictionCol="lr_prediction",
                            rawPredictionCol="lr_raw").fit(projected)
    rf = RandomForestRegressor(featuresCol="pc_vec", labelCol="label", numTrees=3, maxDepth=2,
                               impurity="variance", maxBins=32, seed=SEED,
                               predictionCol="rf_score").fit(projected)
    return PipelineModel(stages=[scaler, pca, lr, rf])


def direction_votes(model: PipelineModel, points: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Score points with a fitted ensemble and vote +1, -1 or 0."""
    scored = model.transform(points)
    v1 = ml.vote(_probability_of_one("lr_probability"), threshold)
    v2 = ml.vote(F.col("rf_score"), threshold)
    return scored.select("point_id", "label", ml.agreement(v1, v2).alias("vote"))


def direction_ensemble(spark: SparkSession, tables_dir: str, threshold: float = 0.6) -> DataFrame:
    """Train the two-model ensemble, save it, reload it and vote on held-out points."""
    pts = ml.seeded_split(ml.with_vector(_labelled(spark, tables_dir)), "point_id", SEED)
    train, test = pts.where("subset = 'train'"), pts.where("subset = 'test'")
    model = direction_ensemble_fit(train)
    path = os.path.join(new_work_dir(spark, "direction-ensemble"), "model")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    return direction_votes(reloaded, test, threshold)


# ------------------------------------------------------------ statistics


def _feature_columns():
    return {i: _features(i) for i in range(N_FEATURES)}


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample variance and non-zero count of each feature."""
    out = column_summary(_points(spark, tables_dir), _feature_columns())
    return out.select(F.col("feature").cast("int"), "mean", "variance", F.col("nonzeros").cast("bigint"))


def feature_correlation(spark: SparkSession, tables_dir: str, x: int = 4, y: int = 5) -> DataFrame:
    """Pearson correlation of two features."""
    out = correlation(_points(spark, tables_dir), _features(x), _features(y))
    return out.select(F.lit(x).cast("int").alias("x"), F.lit(y).cast("int").alias("y"), "n", "pearson")


def feature_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of features."""
    out = correlation_matrix(_points(spark, tables_dir), _feature_columns())
    return out.select(F.col("i").cast("int"), F.col("j").cast("int"), "pearson")


def feature_chi2_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of each categorical feature against the label."""
    pts = _labelled(spark, tables_dir)
    long = pts.select("label", F.posexplode(F.slice("features", 1, 4)).alias("feature", "value"))
    out = chi_square_independence(long, "value", "label", group=["feature"])
    return out.select(F.col("feature").cast("int"), "statistic", "df", "p_value")


def feature_ks_normal(spark: SparkSession, tables_dir: str, feature: int = 4, mean: float = 0.0,
                      std: float = 1.0) -> DataFrame:
    """Kolmogorov-Smirnov test of a feature against a normal distribution."""
    return ks_normal(_points(spark, tables_dir), _features(feature), mean, std)


def feature_kernel_density(spark: SparkSession, tables_dir: str, feature: int = 4, bandwidth: float = 3.0,
                           points: tuple[float, ...] = (-1.0, 2.0, 5.0)) -> DataFrame:
    """Gaussian kernel density of a feature at given points."""
    return kernel_density(_points(spark, tables_dir), _features(feature), list(points), bandwidth)




# Reference SQL (DuckDB) for the deterministic point jobs.
TRAIN_TEST_SPLIT_SQL = """
SELECT point_id, CASE WHEN point_id % 10 < 3 THEN 'test' ELSE 'train' END AS subset
FROM labelled_points WHERE label IS NOT NULL
"""

AGREEMENT_VOTE_SQL = """
WITH s AS (
  SELECT point_id, 1 / (1 + exp(-features[5])) AS s1, 1 / (1 + exp(-features[6])) AS s2 FROM labelled_points
), v AS (
  SELECT point_id, CAST(CASE WHEN s1 > 0.6 THEN 1 WHEN s1 < 0.4 THEN -1 ELSE 0 END AS INTEGER) AS vote1,
         CAST(CASE WHEN s2 > 0.6 THEN 1 WHEN s2 < 0.4 THEN -1 ELSE 0 END AS INTEGER) AS vote2 FROM s
)
SELECT point_id, vote1, vote2, CAST(CASE WHEN vote1 = vote2 THEN vote1 ELSE 0 END AS INTEGER) AS vote FROM v
"""

CLASSIFICATION_METRICS_SQL = """
WITH p AS (
  SELECT label, CASE WHEN features[5] > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM labelled_points
  WHERE label IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS n, avg(CAST(label = prediction AS DOUBLE)) AS accuracy,
       1 - avg(CAST(label = prediction AS DOUBLE)) AS error, avg(CAST(label = prediction AS DOUBLE)) AS precision,
       avg(CAST(label = prediction AS DOUBLE)) AS recall, avg(CAST(label = prediction AS DOUBLE)) AS f_measure
FROM p
"""

INTERACTION_FEATURES_SQL = """
SELECT point_id, label, [features[5], features[6], features[5] * features[6]] AS x FROM labelled_points
"""

FEATURE_SUMMARY_SQL = """
WITH f AS (SELECT unnest(range(12)) AS i, features FROM labelled_points)
SELECT CAST(i AS INTEGER) AS feature, avg(features[i + 1]) AS mean, var_samp(features[i + 1]) AS variance,
       CAST(count(*) FILTER (WHERE features[i + 1] <> 0) AS BIGINT) AS nonzeros
FROM f GROUP BY i
"""

FEATURE_CORRELATION_SQL = """
SELECT 4 AS x, 5 AS y, CAST(count(*) AS BIGINT) AS n, corr(features[5], features[6]) AS pearson FROM labelled_points
"""

BALANCE_CLASSES_SQL = """
WITH c AS (SELECT label, count(*) AS n FROM labelled_points WHERE label IS NOT NULL GROUP BY label),
m AS (SELECT max(n) AS big, min(n) AS small, max(label) FILTER (WHERE n = (SELECT max(n) FROM c)) AS maj FROM c),
k AS (SELECT c.label, CASE WHEN c.label = m.maj THEN 5 ELSE CAST(floor(5 * m.big / m.small) AS INTEGER) END AS k FROM c, m)
SELECT p.point_id, CAST(unnest(range(1, k.k + 1)) AS INTEGER) AS copy, p.label
FROM labelled_points p JOIN k ON p.label = k.label
"""

CLASS_PRECISION_RECALL_SQL = """
WITH s AS (
  SELECT label, 1 / (1 + exp(-features[5])) AS s1, 1 / (1 + exp(-features[6])) AS s2 FROM labelled_points
  WHERE label IS NOT NULL
), v AS (
  SELECT CASE WHEN label = 1 THEN 1 ELSE -1 END AS truth,
         CASE WHEN s1 > 0.6 THEN 1 WHEN s1 < 0.4 THEN -1 ELSE 0 END AS v1,
         CASE WHEN s2 > 0.6 THEN 1 WHEN s2 < 0.4 THEN -1 ELSE 0 END AS v2 FROM s
), w AS (SELECT truth, CASE WHEN v1 = v2 THEN v1 ELSE 0 END AS vote FROM v),
c AS (SELECT 1 AS class UNION ALL SELECT -1)
SELECT CAST(c.class AS INTEGER) AS class,
       CAST(count(*) FILTER (WHERE w.vote = c.class) AS BIGINT) AS predicted,
       CAST(count(*) FILTER (WHERE w.vote = c.class AND w.truth = c.class) AS BIGINT) AS correct,
       CAST(count(*) FILTER (WHERE w.truth = c.class) AS BIGINT) AS actual,
       CAST(count(*) FILTER (WHERE w.vote = c.class AND w.truth = c.class) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE w.vote = c.class), 0) AS precision,
       CAST(count(*) FILTER (WHERE w.vote = c.class AND w.truth = c.class) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE w.truth = c.class), 0) AS recall
FROM c, w GROUP BY c.class
"""

FEATURE_KERNEL_DENSITY_SQL = """
WITH p AS (SELECT unnest([-1.0, 2.0, 5.0]) AS point)
SELECT p.point, avg(exp(-pow((p.point - l.features[5]) / 3.0, 2) / 2) / (3.0 * sqrt(2 * pi()))) AS density
FROM p, labelled_points l GROUP BY p.point
"""

FEATURE_CORRELATION_MATRIX_SQL = """
WITH f AS (SELECT features FROM labelled_points), ij AS (
  SELECT a.i, b.j FROM (SELECT unnest(range(12)) AS i) a, (SELECT unnest(range(12)) AS j) b
)
SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
       CASE WHEN i = j THEN 1.0 ELSE corr(features[i + 1], features[j + 1]) END AS pearson
FROM ij, f GROUP BY i, j
"""
