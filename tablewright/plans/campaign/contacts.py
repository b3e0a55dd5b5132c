"""Validation, cleaning and encoding of the deposit campaign's contacts table.

Clients that appear under several IDs are not deduplicated, and strings are compared exactly.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import flag, holds, named
from tablewright.functions.numbers import DEFAULT_SEED
from tablewright.functions.text import nullify_placeholders, parse_money
from tablewright.operators.cleaning import (
    Expectation,
    OutlierBounds,
    check_expectations,
    fill_nulls,
    compute_fill_values,
    compute_iqr_bounds,
)
from tablewright.operators.custom import make_scalar_udf
from tablewright.operators.encoding import (
    label_encode,
    fit_category_levels,
    write_one_hot_tables,
)
from tablewright.operators.quantiles import exact_quantiles
from tablewright.operators.splits import stratified_split
from tablewright.runtime import checkpoint, create_local_df, run_concurrently
from tablewright.sources.outputs import OutputStore
from tablewright.sources.tables import SCHEMAS, read_table, table_path

log = logging.getLogger(__name__)

NUMERIC_COLUMNS = ["age", "contact_day", "duration", "campaign", "pdays", "previous"]
NOMINAL_COLUMNS = ["job", "marital", "contact", "contact_month", "poutcome"]
FLAG_COLUMNS = {
    "credit_default": "default_flag",
    "housing": "housing_flag",
    "loan": "loan_flag",
}


@dataclass(frozen=True)
class ContactCleaningResult:
    """Cleaned contacts, with the imputed values and the outlier bounds for ``balance``."""

    rows: DataFrame
    fills: dict[str, object]
    fences: OutlierBounds

    def ordinary(self) -> DataFrame:
        """Return the rows that are not outliers."""
        return self.rows.filter(~holds(F.col("is_outlier")))

    def report(self) -> DataFrame:
        """Return a single-row summary of the fill values, outlier bounds and outlier count."""
        return self.rows.agg(
            F.lit(self.fills["balance"]).cast("double").alias("balance_fill"),
            *[
                F.lit(self.fills[name]).cast("string").alias(f"{name}_fill")
                for name in ("job", "education")
            ],
            *[
                F.lit(bound).cast("double").alias(f"{side}_fence")
                for side, bound in self.fences._asdict().items()
            ],
            F.count_if("is_outlier").alias("n_outliers"),
        )


class ContactCleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that applies the fitted cleaning steps, so that a saved model can score raw contacts."""

    fills = Param(
        Params._dummy(), "fills", "the value that fills the gaps of each column"
    )

    def __init__(self, fills: Mapping[str, object] | None = None) -> None:
        super().__init__()
        self._set(fills=dict(fills or {}))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_nulls(
            _normalize_missing_values(dataset, parse_money),
            self.getOrDefault(self.fills),
        )


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contacts table, which has one row per client called."""
    return read_table(spark, data_dir, "bank_contacts")


def is_labelled() -> Column:
    """Return true where the ``deposit`` label is ``yes`` or ``no``."""
    return F.col("deposit").isin("yes", "no")


def opened_deposit() -> Column:
    """Return ``deposit`` as a boolean: true for ``yes``, false for ``no`` and null otherwise."""
    return F.when(is_labelled(), F.col("deposit") == "yes")


def clean_contacts(
    contacts: DataFrame, parse_balance: Callable[[str], Column] = parse_money
) -> ContactCleaningResult:
    """Parse the balance, impute nulls (median balance, mode for job and education) and flag balance outliers."""
    parsed = _normalize_missing_values(contacts, parse_balance)
    (median, outlier_bounds), modes = run_concurrently(
        contacts.sparkSession,
        lambda: _median_and_fences(contacts, parse_balance),
        lambda: compute_fill_values(parsed, ["job", "education"], "mode"),
    )
    fill_values = {"balance": median, **modes}
    imputed = fill_nulls(
        parsed.withColumn("balance_filled", F.col("balance").isNull()), fill_values
    )
    return ContactCleaningResult(
        imputed.withColumn("is_outlier", outlier_bounds.excludes("balance")),
        fill_values,
        outlier_bounds,
    )


def contact_quality_expectations(contacts: DataFrame) -> list[Expectation]:
    """Return the default data quality expectations for the contacts table."""
    is_depositor_married = F.when(opened_deposit(), F.col("marital") == "married")
    return [
        Expectation("column_count", F.lit(len(contacts.columns)), 18, 18),
        Expectation("row_count", F.count("*"), 1),
        Expectation(
            "age_out_of_range", F.count_if(~F.col("age").between(0, 110)), 0, 0
        ),
        Expectation("age_missing", F.count_if(F.col("age").isNull()), 0, 0),
        Expectation("deposit_invalid", F.count_if(opened_deposit().isNull()), 0, 0),
        Expectation("yes_share", F.avg(opened_deposit().cast("int")), 0.3, 0.7),
        Expectation(
            "married_share_of_yes", F.avg(is_depositor_married.cast("int")), 0.3, 0.7
        ),
    ]


def campaign_expectations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    expectations: Sequence[Expectation] | None = None,
) -> DataFrame:
    """Validate the raw contacts table against its expected shape, value ranges and proportions.

    A failed check is logged as an error and does not stop the job. Writes ``outcomes``.
    """
    contacts = spark.read.parquet(table_path(data_dir, "bank_contacts"))
    # Add missing columns as nulls so that they fail their checks instead of failing the job.
    padded = contacts.unionByName(
        create_local_df(spark, [], SCHEMAS["bank_contacts"]), allowMissingColumns=True
    )
    check_results = check_expectations(
        padded, expectations or contact_quality_expectations(contacts)
    )
    outcomes = OutputStore.of(spark, out_dir, "campaign_expectations").write(
        "outcomes", check_results
    )
    for failure in outcomes.filter(~F.col("passed")).drop("passed").collect():
        log.error("Check %s failed: observed %s, allowed %s to %s", *failure)
    return outcomes


def campaign_cleaning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    balance_rule: Callable[[str | None], float | None] | None = None,
) -> DataFrame:
    """Return all contacts with the balance parsed, missing values imputed and balance outliers flagged.

    ``balance_rule`` is a scalar function that replaces the built-in parser. Writes ``cleaned``,
    ``outliers`` and ``report``.
    """
    parse_balance = (
        make_scalar_udf(balance_rule, "double") if balance_rule else parse_money
    )
    cleaning_result = clean_contacts(read_contacts(spark, data_dir), parse_balance)
    written = OutputStore.of(spark, out_dir, "campaign_cleaning").write_all(
        cleaned=cleaning_result.ordinary(),
        outliers=cleaning_result.rows.filter("is_outlier"),
        report=cleaning_result.report(),
    )
    all_contacts = written["cleaned"].unionByName(written["outliers"])
    return all_contacts.select(
        "contact_id", "balance", "balance_filled", "job", "education", "is_outlier"
    )


def campaign_encoding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    levels_dir: str | None = None,
) -> DataFrame:
    """Label-encode education, convert yes/no columns to flags and one-hot encode the other categorical columns.

    Category levels are fitted on the labelled rows. Writes ``encoded``, with one column per indicator, and
    ``levels``; pass that directory as ``levels_dir`` to encode new data with the same schema. Indicators beyond
    the first thousand are written to ``encoded_1``, ``encoded_2`` and so on, each keyed by ``contact_id``.
    ``encoded_codes`` stores the same data with one column per categorical feature.
    """
    contacts = read_contacts(spark, data_dir)
    categorical_cols = ["education", *NOMINAL_COLUMNS]
    levels = (
        spark.read.parquet(levels_dir)
        if levels_dir
        else fit_category_levels(contacts.filter(is_labelled()), categorical_cols)
    )
    flags = {
        name: flag(F.col(column) == "yes") for column, name in FLAG_COLUMNS.items()
    }
    encoded = label_encode(
        contacts, levels, {name: f"{name}_code" for name in categorical_cols}
    ).withColumns(flags)
    passthrough_cols = ["contact_id", "education_code", *flags]
    outputs = OutputStore.of(spark, out_dir, "campaign_encoding")
    one_hot_levels = outputs.write("levels", levels).filter(
        F.col("column_name").isin(*NOMINAL_COLUMNS) & (F.col("code") > 0)
    )
    write_one_hot_tables(
        outputs, "encoded", encoded, passthrough_cols, one_hot_levels, NOMINAL_COLUMNS
    )

    active_indicators = [
        F.when(F.col(f"{name}_code") > 0, F.concat(F.lit(f"{name}_"), name))
        for name in NOMINAL_COLUMNS
    ]
    summary = {
        "indicators": F.concat_ws("|", *active_indicators),
        "n_indicators": F.lit(one_hot_levels.count()),
    }
    return encoded.select(*passthrough_cols, *named(summary))


def campaign_stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = 0.33,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the labelled contacts into a test set and training folds, stratified by ``deposit``."""
    labelled = (
        read_contacts(spark, data_dir)
        .filter(is_labelled())
        .select("contact_id", "deposit")
    )
    return stratified_split(
        labelled, "contact_id", "deposit", test_share, folds=folds, seed=seed
    )


def _normalize_missing_values(
    contacts: DataFrame, parse_balance: Callable[[str], Column]
) -> DataFrame:
    normalized_cols = {
        name: nullify_placeholders(name, "unknown") for name in ("job", "education")
    }
    return contacts.withColumns(
        {"balance": parse_balance("balance"), **normalized_cols}
    )


def _median_and_fences(
    contacts: DataFrame, parse_balance: Callable[[str], Column]
) -> tuple[float | None, OutlierBounds]:
    """Compute the median balance and post-imputation IQR bounds in one scan, parsing each distinct string once."""
    balance_counts = checkpoint(
        contacts.groupBy("balance")
        .count()
        .withColumn("balance", parse_balance("balance"))
    )
    (median,) = exact_quantiles(
        balance_counts, "balance", {"median": 0.5}, weight="count"
    ).first()
    return median, compute_iqr_bounds(
        fill_nulls(balance_counts, {"balance": median}), "balance", weight="count"
    )
