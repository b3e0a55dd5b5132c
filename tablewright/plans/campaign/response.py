"""Campaign response analysis: deposit rates by client attribute and evaluation of simple predictors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import bin_labeled, money_sum, safe_divide
from tablewright.operators.correlation import (
    one_hot_correlations,
    rank_by_f_score,
    target_correlations,
)
from tablewright.operators.metrics import (
    classification_report,
    confusion_matrix,
    precision_recall_curve,
)
from tablewright.operators.significance import (
    ALPHA,
    is_significant,
    ztest_one_proportion,
)
from tablewright.plans.campaign.contacts import (
    NOMINAL_COLUMNS,
    NUMERIC_COLUMNS,
    clean_contacts,
    is_labelled,
    opened_deposit,
    read_contacts,
)
from tablewright.sources.outputs import OutputStore

# Age bins exclude the lower edge and include the upper edge.
AGE_EDGES = (0, 30, 40, 50, 60, 2000)
AGE_GROUPS = ("<30", "30-40", "40-50", "50-60", "60+")


def campaign_response_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the clients who did and did not open a deposit for each attribute value, after cleaning.

    Writes ``profile``, ``depositors`` by education and marital status, and the cleaning ``report``.
    """
    cleaning_result = clean_contacts(read_contacts(spark, data_dir))
    valid_contacts = (
        cleaning_result.ordinary()
        .filter(is_labelled())
        .withColumn("age_group", bin_labeled("age", AGE_EDGES, AGE_GROUPS))
    )
    attributes = ["age_group", "education", *NOMINAL_COLUMNS]
    unpivoted = valid_contacts.unpivot(
        ["deposit", "balance"], attributes, "attribute", "attribute_value"
    )
    profile = (
        unpivoted.dropna(subset="attribute_value")
        .groupBy("attribute", "attribute_value")
        .agg(
            F.count_if(opened_deposit()).alias("n_yes"),
            F.count_if(~opened_deposit()).alias("n_no"),
            F.avg(opened_deposit().cast("int")).alias("yes_share"),
            safe_divide(money_sum("balance"), F.count("balance")).alias("mean_balance"),
        )
    )
    depositors = (
        valid_contacts.filter(opened_deposit())
        .groupBy("education", "marital")
        .agg(F.count("*").alias("n_yes"))
    )
    outputs = OutputStore.of(spark, out_dir, "campaign_response_profile")
    return outputs.write_all(
        profile=profile, depositors=depositors, report=cleaning_result.report()
    )["profile"]


def campaign_best_features(
    spark: SparkSession, data_dir: str, *, keep: int = 15
) -> DataFrame:
    """Rank numeric and one-hot encoded features by their correlation with opening a deposit."""
    contacts = read_contacts(spark, data_dir).withColumn(
        "opened", opened_deposit().cast("double")
    )
    numeric_correlations = target_correlations(contacts, NUMERIC_COLUMNS, "opened")
    categorical_correlations = one_hot_correlations(
        contacts, ["education", *NOMINAL_COLUMNS], "opened"
    )
    return rank_by_f_score(
        numeric_correlations.unionByName(categorical_correlations), keep
    )


def deposit_rate_test(
    spark: SparkSession, data_dir: str, *, expected: float = 0.4, alpha: float = ALPHA
) -> DataFrame:
    """Test whether each occupation's deposit rate differs from ``expected``."""
    contacts = read_contacts(spark, data_dir).filter(
        is_labelled() & F.col("job").isNotNull()
    )
    result = ztest_one_proportion(contacts, opened_deposit(), expected, ["job"])
    return result.withColumnRenamed("share", "yes_share").withColumn(
        "reject", is_significant("p_value", alpha)
    )


def campaign_rule_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    long_call_seconds: int = 300,
) -> DataFrame:
    """Report precision, recall and F1 for the rule that long calls predict a deposit. Writes ``confusion_matrix``."""
    calls = read_contacts(spark, data_dir).filter(
        is_labelled() & F.col("duration").isNotNull()
    )
    predicted = F.when(F.col("duration") >= long_call_seconds, "yes").otherwise("no")
    outputs = OutputStore.of(spark, out_dir, "campaign_rule_report")
    confusion = outputs.write(
        "confusion_matrix", confusion_matrix(calls, "deposit", predicted)
    )
    return classification_report(confusion, ["yes", "no"])


def campaign_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve, its area and the best threshold for call duration as a deposit predictor."""
    return precision_recall_curve(
        read_contacts(spark, data_dir), opened_deposit(), "duration"
    )
