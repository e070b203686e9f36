"""Growth models, trained on an earlier cohort of brands and applied to a later one.

Every model is a pipeline that starts from raw feature columns, so saved models are self-contained.
"""

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, isnull, lit, row_number, when

from tillmark.columns import BRAND, CATEGORY, MODEL_INPUTS, ROW_ID
from tillmark.operators.core.grouping import with_aggregates
from tillmark.operators.growth.eligibility import DEFAULT_RULES, GrowthRules
from tillmark.operators.growth.ranking import with_global_rank, with_winner_cutoff
from tillmark.sources.scratch import materialize

GROUP_INPUTS = (CATEGORY, "department")
# Hashing categories and departments keeps the model size fixed and handles unseen values.
GROUP_HASH_BUCKETS = 512
RIDGE_PENALTY = 0.001

_SIZE_INPUTS = ("numstores", "preperiod_sps", "preperiod_sales")


def _finite_or_zero_sql(column: str) -> str:
    return f"IF(abs(double({column})) < double('inf'), double({column}), 0D)"


def _build_terms(column: str) -> dict[str, str]:
    """Return the model terms derived from one input column, as ``{term: SQL}``.

    Missing values are imputed with 0, so 0 gets its own indicator term. Non-size features affect
    the growth rate, so their effect on sales gain scales with brand size. They therefore also get
    an interaction term with sales.
    """
    value = _finite_or_zero_sql(column)
    signed_log = f"sign({value}) * log1p(abs({value}))"
    terms = {"value": value, "damped": signed_log, "is_zero": f"double({value} = 0)"}
    if column not in _SIZE_INPUTS:
        terms["by_sales"] = f"{signed_log} * {_finite_or_zero_sql('preperiod_sales')}"
    return {f"{column}_{term}": sql for term, sql in terms.items()}


TERMS_BY_INPUT = {name: _build_terms(name) for name in MODEL_INPUTS}
TERMS = {term: sql for terms in TERMS_BY_INPUT.values() for term, sql in terms.items()}


def build_feature_stages() -> list[Transformer]:
    """Build the stateless stages that transform input columns into the ``features`` vector."""
    select_list = ", ".join(f"{sql} AS {term}" for term, sql in TERMS.items())
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        FeatureHasher(
            inputCols=list(GROUP_INPUTS),
            outputCol="groups",
            numFeatures=GROUP_HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*TERMS, "groups"], outputCol="features"),
    ]


def fit_growth_model(scored_df: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression for ``actual_score``, or return ``None`` if the input is empty."""
    training_df = _select_training_data(scored_df, "actual_score")
    if training_df.isEmpty():
        return None
    regression = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
    return Pipeline(stages=[*build_feature_stages(), regression]).fit(training_df)


def fit_winner_classifier(ranked_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression for ``actual_winner``, or return ``None`` if a class is missing."""
    training_df = _select_training_data(ranked_df, "actual_winner")
    if not has_both_labels(training_df, "label"):
        return None
    regression = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4)
    return Pipeline(stages=[*build_feature_stages(), regression]).fit(training_df)


def has_both_labels(df: DataFrame, label_col: str) -> bool:
    """Return whether a binary label column contains both 0 and 1, as classifier fitting requires."""
    return tuple(df.agg(F.min(label_col), F.max(label_col)).first()) == (0, 1)


def with_probability(
    df: DataFrame, classifier: PipelineModel | None, output_col: str
) -> DataFrame:
    """Add the positive-class probability. Returns no rows if ``classifier`` is ``None``."""
    if classifier is None:
        return empty_predictions(df, output_col)
    probability = vector_to_array("probability")[1]
    return classifier.transform(df).select(*df.columns, probability.alias(output_col))


def empty_predictions(df: DataFrame, output_col: str) -> DataFrame:
    """Return an empty DataFrame with the input schema plus the prediction column."""
    return df.withColumn(output_col, lit(None).cast("double")).filter(lit(False))


def explain_predictions(
    brands: DataFrame, model: PipelineModel | None, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each input's contribution to the predictions of a ``fit_growth_model`` model.

    The model is additive, so each ``contribution`` is exact: the sum of the input's terms for the
    brand, minus its mean over all brands. A brand's contributions sum to its prediction minus the
    mean prediction. The ``category`` contribution includes the department.

    Rows with scope ``winner`` explain each predicted winner. Rows with scope ``overall`` hold each
    input's mean absolute contribution. ``reason_rank`` 1 is the largest contribution.
    """
    inputs = [*MODEL_INPUTS, CATEGORY]
    means = {f"{name}_mean": avg(f"{name}_part") for name in inputs}
    ranked_df = with_global_rank(
        _compute_contributions(brands, model), "predicted_score", "pred_rank"
    )
    stack_args = ", ".join(f"'{name}', {name}_part - {name}_mean" for name in inputs)
    brand_cols = (ROW_ID, CATEGORY, BRAND, "predicted_score", "pred_rank")
    contributions = with_aggregates(
        with_winner_cutoff(ranked_df, rules), **means
    ).selectExpr(
        *brand_cols,
        "cutoff",
        f"stack({len(inputs)}, {stack_args}) AS (input, contribution)",
    )
    winners = contributions.filter(col("pred_rank") <= col("cutoff"))
    importances = contributions.groupBy("input").agg(
        avg(F.abs("contribution")).alias("contribution")
    )
    rank_window = Window.partitionBy(ROW_ID).orderBy(desc("contribution"), "input")
    return winners.unionByName(importances, allowMissingColumns=True).select(
        when(isnull(ROW_ID), "overall").otherwise("winner").alias("scope"),
        *brand_cols,
        row_number().over(rank_window).alias("reason_rank"),
        "input",
        "contribution",
    )


def _select_training_data(brands: DataFrame, label_col: str) -> DataFrame:
    """Select only the model inputs and the label to prevent target leakage."""
    return materialize(
        brands.select(*GROUP_INPUTS, *MODEL_INPUTS, col(label_col).alias("label"))
    )


def _compute_contributions(brands: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return ``predicted_score`` and each input's weighted term sum (``<input>_part``) per brand."""
    base_df = brands.select(ROW_ID, CATEGORY, BRAND)
    if model is None:
        for name in (
            "predicted_score",
            *(f"{name}_part" for name in (*MODEL_INPUTS, CATEGORY)),
        ):
            base_df = empty_predictions(base_df, name)
        return base_df
    regression = model.stages[-1]
    weights = dict(zip(TERMS, regression.coefficients.toArray().tolist()))
    numeric_contributions = {
        f"{name}_part": sum(col(term) * weights[term] for term in terms)
        for name, terms in TERMS_BY_INPUT.items()
    }
    group_contribution = (
        col("prediction") - regression.intercept - sum(numeric_contributions.values())
    )
    return model.transform(brands).select(
        *base_df.columns,
        col("prediction").alias("predicted_score"),
        *(
            contribution.alias(name)
            for name, contribution in numeric_contributions.items()
        ),
        group_contribution.alias(f"{CATEGORY}_part"),
    )
