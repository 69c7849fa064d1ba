"""Detection and standardization of inconsistent code labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, first

from beatbook.operators.counting import count_by_keys
from beatbook.operators.skew import Lookup
from beatbook.sources.workspace import checkpoint

# Maps each code column to its label column.
LABEL_COLUMNS = {
    "area": "area_name",
    "crm_cd": "crm_cd_desc",
    "premis_cd": "premis_desc",
    "weapon_used_cd": "weapon_desc",
    "status": "status_desc",
}


def code_label_conflicts(incidents: DataFrame) -> DataFrame:
    """Return the labels that differ from their code's canonical (most frequent) label, ``main_label``.

    Rankings group by label, so each variant lowers the canonical label's count.
    """
    return _count_labels(incidents).where("label <> main_label")


def standardize_labels(incidents: DataFrame) -> DataFrame:
    """Replace every label, including nulls, with its code's canonical label.

    Labels without a code are left unchanged. This stops spelling variants from splitting ranking counts.
    """
    canonical_labels = checkpoint(_count_labels(incidents).where("label = main_label"))
    for code, label in LABEL_COLUMNS.items():
        label_lookup = Lookup(
            canonical_labels.where(f"field = '{code}'").selectExpr(
                f"code AS {code}", "main_label"
            ),
            [code],
        )
        relabelled = label_lookup.join(incidents).withColumn(
            label, coalesce("main_label", label)
        )
        incidents = relabelled.selectExpr(*incidents.columns)
    return incidents


def _count_labels(incidents: DataFrame) -> DataFrame:
    """Count rows per code column, code and label, and add the code's most frequent label (the smallest on ties)."""
    stack_args = ", ".join(
        f"'{code}', {code}, {label}" for code, label in LABEL_COLUMNS.items()
    )
    stacked = incidents.selectExpr(
        f"stack({len(LABEL_COLUMNS)}, {stack_args}) AS (field, code, label)"
    ).dropna()
    frequency_window = Window.partitionBy("field", "code").orderBy(desc("n"), "label")
    return count_by_keys(stacked, *stacked.columns).withColumns(
        {
            "main_label": first("label").over(frequency_window),
            "n_main": F.max("n").over(frequency_window),
        }
    )
