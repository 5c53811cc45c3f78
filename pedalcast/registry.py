"""Saved models: one replaceable folder, or numbered versions published safely.

A version is a folder ``<models>/v<NNNNNN>`` that counts only once its mark
``_PUBLISHED`` exists. The model itself lies in a subfolder of its own, which
the mark names. The mark is created last, and only one publisher can create
it, so a scorer never sees a partly written model, a publisher that stopped
halfway leaves nothing that matters, and two publishers get two versions.
"""

from __future__ import annotations

import re
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from pedalcast import storage

MARK = "_PUBLISHED"
_VERSION = re.compile(r"^v(\d{6,})$")


def save_model(model: PipelineModel, path: str) -> None:
    """Save ``model`` to ``path``, replacing any earlier model there."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def saved_signature(path: str) -> tuple[str, str]:
    """Differs for every saved model: its metadata hold a unique id and the time of saving."""
    return path, SparkSession.active().read.text(f"{path.rstrip('/')}/metadata").first()[0]


def version_folder(models_dir: str, version: int) -> str:
    return f"{models_dir.rstrip('/')}/v{version:06d}"


def complete_versions(models_dir: str) -> list[int]:
    """Version numbers whose mark exists, ascending."""
    numbers = [int(m[1]) for name, _, _ in storage.entries(models_dir) if (m := _VERSION.match(name))]
    return sorted(n for n in numbers if storage.exists(f"{version_folder(models_dir, n)}/{MARK}"))


def latest_version(models_dir: str) -> int | None:
    versions = complete_versions(models_dir)
    return versions[-1] if versions else None


def version_path(models_dir: str, version: int) -> str:
    """The folder of a complete version's model."""
    folder = version_folder(models_dir, version)
    return f"{folder}/{storage.first_record(f'{folder}/{MARK}')}"


def publish_model(model: PipelineModel, models_dir: str) -> int:
    """Store ``model`` as one more than the highest complete version; return its number.

    What an unfinished publication left in that version's folder is ignored.
    If another publisher completes the version first, the next one is taken.
    """
    while True:
        version = (latest_version(models_dir) or 0) + 1
        folder, name = version_folder(models_dir, version), f"model-{uuid.uuid4().hex}"
        model.write().save(f"{folder}/{name}")
        if storage.create_file(f"{folder}/{MARK}", name):
            return version


def load_latest(models_dir: str) -> tuple[int, PipelineModel]:
    """The newest complete version and its model."""
    version = latest_version(models_dir)
    if version is None:
        raise FileNotFoundError(f"no published model under {models_dir}")
    return version, load_model(version_path(models_dir, version))
