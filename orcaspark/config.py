"""Parameters of the analyses, gathered in frozen dataclasses.

Every operator takes its years, focus entity, stages and lake layout from these objects, so the
same code serves any planned-versus-actual ledger.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AnalysisConfig:
    """What the execution reports measure and for whom."""

    reference_year: int = 2024
    complete_years: tuple[int, ...] = (2019, 2020, 2021, 2022, 2023, 2024)
    focus_entity: str = "7000001"
    # Priority functions, in report order.
    priority_functions: tuple[str, ...] = ("Saúde", "Educação")
    committed_stage: str = "Despesas Empenhadas"
    paid_stage: str = "Despesas Pagas"
    liquidated_stage: str = "Despesas Liquidadas"
    # Committed but not yet liquidated at year end, carried to the next year.
    unprocessed_payables_stage: str = "Inscrição de Restos a Pagar Não Processados"


@dataclass(frozen=True)
class QualityConfig:
    """What the validation suite expects of a ledger."""

    expected_years: tuple[int, ...] = (2019, 2020, 2021, 2022, 2023, 2024, 2025)


@dataclass(frozen=True)
class LakeLayout:
    """Where archives and landed report text live, as written in the ``path`` columns."""

    archive_root: str = "/lake/zips"
    landed_root: str = "/lake/landed"
    # Base name of the report member inside an archive (matched ignoring case).
    member_name: str = "finbra.csv"
    # File name of a landed report inside its target folder.
    landed_file: str = "finbra.csv"

    def archive_prefix(self) -> str:
        return self.archive_root.rstrip("/") + "/"

    def landed_prefix(self) -> str:
        return self.landed_root.rstrip("/") + "/"


DEFAULT_ANALYSIS = AnalysisConfig()
DEFAULT_QUALITY = QualityConfig()
DEFAULT_LAYOUT = LakeLayout()
