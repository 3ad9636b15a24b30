"""Mixed-effects models that decompose variance in application propensity by client and month."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from panelspark.credit import APPLICATION_COUNT, APPLIED, CREDIT_SPEC, KEYS
from panelspark.features.scaling import Standardizer
from panelspark.functions.numeric import classify, pearson_residual
from panelspark.models.base import SCORE
from panelspark.models.mixed import MixedLogit, MixedLogitModel, intraclass_correlations
from panelspark.operators.distributions import score_histogram
from panelspark.operators.history import add_previous_value
from panelspark.operators.metrics import confusion_matrix
from panelspark.operators.panel import filter_labelled
from panelspark.plans.inputs import load_panel
from panelspark.runtime import checkpoint, run_concurrently, create_local_df
from panelspark.sources.artifacts import open_run
from panelspark.sources.registry import save_model

SCALED_INPUTS = [
    "nr_credit_trx",
    "min_balance",
    "volume_credit_trx",
    "volume_debit_trx",
]
PREVIOUS_APPLICATIONS_COL = "previous_applications"


def _get_training_rows(panel: DataFrame) -> DataFrame:
    """Return the labelled client-months with no missing features."""
    rows = filter_labelled(
        add_previous_value(
            panel, CREDIT_SPEC, APPLICATION_COUNT, PREVIOUS_APPLICATIONS_COL
        ),
        CREDIT_SPEC,
    )
    return checkpoint(
        rows.select(*KEYS, APPLIED, *SCALED_INPUTS, PREVIOUS_APPLICATIONS_COL).dropna()
    )


def _fit_pipeline(rows: DataFrame) -> PipelineModel:
    scaler = Standardizer(SCALED_INPUTS, sample=True).fit(rows)
    model = MixedLogit(CREDIT_SPEC, [*SCALED_INPUTS, PREVIOUS_APPLICATIONS_COL]).fit(
        scaler.transform(rows)
    )
    return PipelineModel([scaler, model])


def _build_reports(spark: SparkSession, model: MixedLogitModel) -> dict[str, DataFrame]:
    convergence_rows = [(model.iterations, model.converged)]
    convergence_df = create_local_df(
        spark, convergence_rows, "iterations int, converged boolean"
    )
    return {"convergence": convergence_df, "coefficients": model.coefficient_table()}


def mixed_model_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Fit a logistic model with client and month random intercepts, and save it with all effects.

    Returns the coefficients and each random effect's variance and intraclass correlation. Also
    writes the convergence status and the coefficients' standard errors and p-values.
    """
    pipeline_model = _fit_pipeline(_get_training_rows(load_panel(spark, data_dir)))
    model = pipeline_model.stages[-1]
    run = open_run(spark, "mixed_model_study", output_dir, run_id)
    run_concurrently(
        spark,
        [
            lambda: save_model(run, "mixed_effects", pipeline_model),
            lambda: run.write_all("reports", _build_reports(spark, model)),
        ],
    )
    variances = {"client": model.entity_variance, "month": model.period_variance}
    estimates = {
        **model.coefficients,
        **{f"var_{name}": variance for name, variance in variances.items()},
        **{
            f"icc_{name}": icc
            for name, icc in intraclass_correlations(variances).items()
        },
    }
    return create_local_df(
        spark,
        [(term, estimate, model.rows) for term, estimate in estimates.items()],
        "term string, estimate double, n_rows long",
    )


def mixed_model_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Return the mixed model's coefficients with their standard errors, z-values and p-values.

    These three statistics are null for terms that are not identifiable from the data. Also writes
    the convergence and coefficient reports.
    """
    rows = _get_training_rows(load_panel(spark, data_dir))
    reports = _build_reports(spark, _fit_pipeline(rows).stages[-1])
    open_run(spark, "mixed_model_coefficients", output_dir, run_id).write_all(
        "reports", reports
    )
    counts = rows.agg(count("*"), *map(count_distinct, KEYS)).first()
    named_counts = zip(["n_rows", "n_clients", "n_months"], counts, strict=True)
    return reports["coefficients"].withColumns(
        {name: lit(n).cast("long") for name, n in named_counts}
    )


def mixed_model_fitted_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Return the mixed model's effects, predicted probability and residual per client-month.

    Also writes the confusion matrix and a histogram of the predicted probabilities.
    """
    rows = _get_training_rows(load_panel(spark, data_dir))
    scored_df = _fit_pipeline(rows).transform(rows)
    fitted_df = checkpoint(
        scored_df.selectExpr(
            *KEYS,
            APPLIED,
            "fixed_part",
            "entity_effect AS client_effect",
            "period_effect AS month_effect",
            f"{SCORE} AS predicted_prob",
        ).withColumns(
            {
                "predicted_class": classify("predicted_prob", 0.5),
                "residual": pearson_residual(APPLIED, "predicted_prob"),
            }
        )
    )
    reports = {
        "confusion_matrix": confusion_matrix(fitted_df, APPLIED, "predicted_class"),
        "probability_histogram": score_histogram(fitted_df, "predicted_prob", bins=20),
    }
    open_run(spark, "mixed_model_fitted_rows", output_dir, run_id).write_all(
        "reports", reports
    )
    return fitted_df
