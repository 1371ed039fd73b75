"""Shared run context for batch jobs."""

from collections.abc import Sequence
from dataclasses import asdict, is_dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models.factors import FactorModel
from shelfrank.models.objectives import Objective
from shelfrank.models.training import fit
from shelfrank.storage.folders import Folder
from shelfrank.storage.runs import RunFolder


class JobRun(RunFolder):
    """A job's output folder, bound to the job name, parameters and input fingerprints."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        job: str,
        inputs: Sequence[str],
        **job_params
    ):
        serialized_params = {
            name: asdict(v) if is_dataclass(v) else v for name, v in job_params.items()
        }
        fingerprints = [Folder(spark, path).fingerprint() for path in inputs]
        super().__init__(
            spark, output, {"job": job, "inputs": fingerprints, **serialized_params}
        )

    def model(
        self, train_df: DataFrame, objective: Objective, **options
    ) -> FactorModel:
        """Load the saved ``model`` or train it. Interrupted training resumes from the last saved iteration."""
        checkpoint_path = (self.folder / "training").path
        return FactorModel.load_or_train(
            self.folder / "model",
            lambda: fit(train_df, objective, progress=checkpoint_path, **options),
        )
