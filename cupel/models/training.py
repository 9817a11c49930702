"""Shared model utilities: time-based training split and versioned model persistence."""

from datetime import date

from pyspark.ml import Model
from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.filesystem import list_folder, read_text_file, write_text_file
from cupel.functions.times import extract_date
from cupel.sinks.warehouse import Warehouse

TRAINING_CUTOFF = date(2025, 4, 1)


def is_training_row(label_col: str, cutoff_date: date) -> Column:
    """Return whether an application is labeled and was created before the cutoff. Never null, so safe to negate."""
    return F.col(label_col).isNotNull() & F.coalesce(
        extract_date("created_on") < cutoff_date, F.lit(False)
    )


def save_model(warehouse: Warehouse, name: str, model: Model) -> None:
    """Save the model as a new version alongside the warehouse tables."""
    model_dir = warehouse.side_folder("models", name)
    version = 1 + max(
        (
            int(entry)
            for entry in list_folder(warehouse.spark, model_dir)
            if entry.isdigit()
        ),
        default=0,
    )
    model.save(f"{model_dir}/{version}")
    write_text_file(warehouse.spark, f"{model_dir}/LATEST", str(version))


def load_model[Kind: Model](
    warehouse: Warehouse, name: str, model_class: type[Kind]
) -> Kind | None:
    """Load the latest fully saved version of the model, or return None if it was never trained."""
    model_dir = warehouse.side_folder("models", name)
    version = read_text_file(warehouse.spark, f"{model_dir}/LATEST")
    return model_class.load(f"{model_dir}/{version}") if version else None
