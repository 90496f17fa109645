"""The nine inputs of the consolidation, loaded by name from a folder of Parquet tables.

Each table is read once per :class:`Inputs`; ``ord`` keeps its input order.
Text is trimmed at both ends, except the values of the two regional bird
lists, which the jobs copy as given.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxastat.sources.normalize import trim_text
from taxastat.sources.ordinal import read_parquet_ordered

TAXONOMY = "taxref"
PREVIOUS_TAXONOMY = "taxref_previous"
REGISTER = "bdc"
PREVIOUS_REGISTER = "bdc_previous"
TERRITORIES = "dep"
BREEDING = "lrnn"
WINTERING = "lrnh"
PASSAGE = "lrnp"
WETLAND = "zh"
PACA_BIRDS = "lrr_paca"
AURA_BIRDS = "lrr_aura"

TABLES = [TAXONOMY, REGISTER, TERRITORIES, BREEDING, WINTERING, PASSAGE, WETLAND, PACA_BIRDS, AURA_BIRDS]

REGISTER_COLUMNS = [
    "CD_NOM", "CD_REF", "LB_NOM", "LB_TYPE_STATUT", "LB_ADM_TR", "NIVEAU_ADMIN", "CODE_STATUT",
    "LABEL_STATUT", "RQ_STATUT", "FULL_CITATION", "DOC_URL", "REGNE", "CLASSE",
]
TAXONOMY_COLUMNS = [
    "CD_NOM", "CD_REF", "RANG", "FR", "REGNE", "CLASSE", "ORDRE", "FAMILLE", "HABITAT",
    "GROUP1_INPN", "GROUP2_INPN", "GROUP3_INPN", "LB_NOM", "NOM_COMPLET", "NOM_VERN",
]
BIRD_LIST_VALUES = ["LRR_N", "LRR_N_det", "LRR_H", "LRR_H_det", "LRR_P", "LRR_P_det"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Inputs:
    """Lazily loaded, trimmed inputs of one folder; each property is one scan.

    ``trimmed`` declares that the stored text is already trimmed (a staged
    copy), so values are read as stored and filters on them reach the scan.
    """

    def __init__(self, spark: SparkSession, root: str, trimmed: bool = False):
        self.spark = spark
        self.root = root
        self.trimmed = trimmed

    def _clean(self, df: DataFrame) -> DataFrame:
        return df if self.trimmed else trim_text(df)

    def raw(self, name: str) -> DataFrame:
        """The table as stored, with ``ord``."""
        return read_parquet_ordered(self.spark, table_path(self.root, name))

    @cached_property
    def taxonomy(self) -> DataFrame:
        return self._clean(self.raw(TAXONOMY))

    @cached_property
    def previous_taxonomy(self) -> DataFrame:
        """The taxonomy one release earlier."""
        return self._clean(self.raw(PREVIOUS_TAXONOMY))

    @cached_property
    def register(self) -> DataFrame:
        return self._clean(self.raw(REGISTER))

    @cached_property
    def previous_register(self) -> DataFrame:
        """The register one release earlier."""
        return self._clean(self.raw(PREVIOUS_REGISTER))

    @cached_property
    def territories(self) -> DataFrame:
        return self._clean(self.raw(TERRITORIES))

    @cached_property
    def breeding(self) -> DataFrame:
        return self._clean(self.raw(BREEDING))

    @cached_property
    def wintering(self) -> DataFrame:
        return self._clean(self.raw(WINTERING))

    @cached_property
    def passage(self) -> DataFrame:
        return self._clean(self.raw(PASSAGE))

    @cached_property
    def wetland(self) -> DataFrame:
        return self._clean(self.raw(WETLAND))

    @cached_property
    def paca_birds(self) -> DataFrame:
        return self.raw(PACA_BIRDS)

    @cached_property
    def aura_birds(self) -> DataFrame:
        return self.raw(AURA_BIRDS)

    def name_ids(self) -> DataFrame:
        """(CD_NOM, CD_REF) of every name: the one-hop synonym lookup table."""
        return self.taxonomy.select("CD_NOM", "CD_REF")


def ids_as_long(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("bigint") for c in columns})


class FrameInputs(Inputs):
    """Inputs given as DataFrames (each with ``ord``), e.g. rows already in memory."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, "")
        self.frames = frames

    def raw(self, name: str) -> DataFrame:
        return self.frames[name]
