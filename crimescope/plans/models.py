"""Learning from the incidents: hotspots, arrest outcomes, future volumes.

* Hotspots: k-means on incident locations, started from the police
  stations, so each centre shows where a station's incidents really cluster.
* Arrest outcome: a logistic regression (Spark ML, fitted with distributed
  L-BFGS) predicting whether an incident ends in an arrest, evaluated on
  incidents held out by a hash of their record number.
* Volume forecast: per area, a least-squares fit of monthly counts on a
  linear trend and month-of-year effects.  Spark does the counting; each
  area's fit sees only its own monthly totals (a few hundred numbers), so
  no area, however busy, sends its rows to one task.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from crimescope.functions.dates import parse_report_date
from crimescope.functions.geo import usable_point
from crimescope.functions.numbers import text_double, whole_int
from crimescope.operators.kmeans import lloyd
from crimescope.operators.nearest import usable_stations
from crimescope.operators.partitioning import spread

ARREST_STATUSES = ("AA", "JA")


def hotspot_kmeans(incidents: DataFrame, raw_stations: DataFrame, rounds: int = 10) -> DataFrame:
    """fid, lat, lon, n of each centre after ``rounds`` rounds started at the stations."""
    pts = spread(incidents.where(usable_point("lat", "lon")).select("lat", "lon"))
    st = raw_stations.select(
        whole_int("fid").alias("fid"), text_double("y").alias("lat"), text_double("x").alias("lon")
    )
    st = usable_stations(st)
    # One centre per station, so the driver holds no more than the station table.
    centres = [(r["fid"], r["lat"], r["lon"]) for r in st.collect()]
    out = lloyd(pts, centres, rounds)
    return out.select(F.col("id").alias("fid"), "lat", "lon", "n")


def _category(name: str):
    """Category text with NULL and blank values as '?' (labels must be non-empty)."""
    c = F.trim(F.col(name))
    return F.when(c.isNotNull() & (c != ""), c).otherwise(F.lit("?"))


def arrest_features(incidents: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Label and raw features per incident for the arrest model.

    Every row is used: ``held_out`` marks the evaluation rows, chosen by a
    hash of the record number falling in the first ``test_share`` of its
    range, so all versions of a record land on the same side.
    """
    age = whole_int("vict_age")
    return incidents.select(
        "dr_no",
        F.col("status").isin(*ARREST_STATUSES).cast("double").alias("label"),
        F.coalesce(F.floor(F.col("time_occ") / 100), F.lit(-1)).cast("double").alias("hour"),
        F.when(age > 0, age).cast("double").alias("age"),
        _category("area").alias("area_f"),
        _category("premis_cd").alias("premis_f"),
        _category("crm_cd").alias("crime_f"),
        _category("vict_sex").alias("sex_f"),
        _category("vict_descent").alias("descent_f"),
        _category("part_1_2").alias("part_f"),
        F.col("weapon_used_cd").isNotNull().cast("double").alias("weapon"),
        ((F.xxhash64("dr_no").bitwiseAND(F.lit(0x7FFFFFFF)) / F.lit(float(1 << 31))) < F.lit(test_share)).alias(
            "held_out"
        ),
    )


def fit_arrest_model(incidents: DataFrame, max_iter: int = 30):
    """Fit the arrest model on the training rows; return (model, features)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler

    feats = arrest_features(incidents)
    cats = ["area_f", "premis_f", "crime_f", "sex_f", "descent_f", "part_f"]
    stages = [
        StringIndexer(inputCols=cats, outputCols=[c + "_i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[c + "_i" for c in cats], outputCols=[c + "_v" for c in cats], handleInvalid="keep"),
        Imputer(inputCols=["age"], outputCols=["age_i"], strategy="median"),
        VectorAssembler(inputCols=["hour", "age_i", "weapon"] + [c + "_v" for c in cats], outputCol="features"),
        LogisticRegression(maxIter=max_iter, regParam=0.001, elasticNetParam=0.0),
    ]
    model = Pipeline(stages=stages).fit(feats.where(~F.col("held_out")))
    return model, feats


def arrest_outcome_model(incidents: DataFrame) -> DataFrame:
    """Held-out evaluation of the arrest model: one row per metric.

    Metrics: train_rows, test_rows, base_rate (arrest share in the test
    rows), accuracy, majority_accuracy (always predicting the commoner
    class), auc (area under the ROC curve on the test rows).
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    model, feats = fit_arrest_model(incidents)
    test = model.transform(feats.where(F.col("held_out")))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(test)
    stats = test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("label").alias("base_rate"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
    train_rows = feats.where(~F.col("held_out")).agg(F.count(F.lit(1)).alias("train_rows"))
    wide = stats.crossJoin(train_rows).withColumn("auc", F.lit(float(auc)))
    metrics = ["train_rows", "test_rows", "base_rate", "accuracy", "majority_accuracy", "auc"]
    wide = wide.withColumn("majority_accuracy", F.greatest(F.col("base_rate"), 1 - F.col("base_rate")))
    pairs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def monthly_area_counts(incidents: DataFrame) -> DataFrame:
    """area, ym (months since year 0), n."""
    ym = F.col("year") * 12 + F.col("month") - 1
    return (
        incidents.where(F.col("year").isNotNull())
        .groupBy("area", ym.alias("ym"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def forecast_area_months(counts: DataFrame, last_ym: int | None = None, horizon: int = 6) -> DataFrame:
    """Per area, forecast the ``horizon`` months after ``last_ym`` from monthly counts.

    ``counts`` holds area, ym, n.  Months without rows count 0 between the
    area's first month and ``last_ym`` (the last month in the data when not
    given).  Returns area, year, month, forecast (never below 0).
    """
    if last_ym is None:
        last = counts.agg(F.max("ym")).first()[0]
        last_ym = int(last) if last is not None else 0
    h = int(horizon)
    end = int(last_ym)

    def fit(pdf):
        import numpy as np
        import pandas as pd

        area = pdf["area"].iloc[0]
        start = int(pdf["ym"].min())
        months = np.arange(start, end + 1)
        series = pd.Series(0.0, index=months)
        series.loc[pdf["ym"].to_numpy()] = pdf["n"].to_numpy(dtype=float)
        future = np.arange(end + 1, end + 1 + h)

        def design(ym):
            t = (ym - start).astype(float)
            cols = [np.ones_like(t), t]
            for m in range(1, 12):
                cols.append(((ym % 12) == m).astype(float))
            return np.column_stack(cols)

        coef, *_ = np.linalg.lstsq(design(months), series.to_numpy(), rcond=None)
        pred = np.maximum(design(future) @ coef, 0.0)
        return pd.DataFrame(
            {"area": area, "year": (future // 12).astype("int32"), "month": (future % 12 + 1).astype("int32"), "forecast": pred}
        )

    schema = "area string, year int, month int, forecast double"
    return counts.where(F.col("ym") <= end).groupBy("area").applyInPandas(fit, schema)


def incident_volume_forecast(incidents: DataFrame, horizon: int = 6) -> DataFrame:
    """Monthly incident forecasts per area for the ``horizon`` months after the data ends.

    The data ends with the month of the latest report: no incident is
    reported before it occurs, so a mistyped occurrence date in the future
    moves nothing.
    """
    reported = parse_report_date(F.col("date_rptd"))
    last = incidents.where(F.col("year").isNotNull()).agg(F.max(F.year(reported) * 12 + F.month(reported) - 1)).first()[0]
    return forecast_area_months(monthly_area_counts(incidents), last, horizon)
