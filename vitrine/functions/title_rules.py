"""Attribute rules read out of upper-cased product titles.

Every rule is a Java regular expression evaluated with ``regexp_extract``: the
leftmost match in the title wins and, at the same position, the earlier
alternative. There are no word boundaries, so ``2X8GB`` reads as 8 GB and
``LGA1700 H610M`` yields chipset ``A170``; these readings are kept on purpose
so the parsed values stay comparable with earlier loads. A NULL title yields
NULL in every attribute.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import default_number, default_text

# Brand vocabularies, in the order they are tried at one position.
MOTHERBOARD_BRANDS = (
    "ASUS", "MSI", "GIGABYTE", "ASROCK", "AORUS", "DUEX", "AFOX", "BIOSTAR", "PCWARE",
    "BLUECASE", r"BRAZIL\s?PC", r"ALLIGATOR\s?SHOP", "GOLINE", "GOLDENTEC", "LENOVO",
    "BRX", "OXY", "REVENGER", r"ART\s?TECH",
)
MEMORY_BRANDS = (
    "KINGSTON", "XPG", "HUSKY", "RISE MODE", "KABUM!", "CORSAIR", "CRUCIAL", "ADATA",
    "LEXAR", "OXY", "NEOLOGIC", "NTC", "PEG", "BRAZILPC", "IOWAY", "SEGOTEP",
    "WIN MEMORY", "KEEPDATA", "HYPERX", "PATRIOT", "BEST MEMORY", "KTROK", "PROSMART",
    "DALE7", "PRIMETEK", "REDRAGON", "HIKVISION", "EASY MEMORY", "SAMSUNG", "DELL",
)
VIDEO_CARD_BRANDS = (
    "AITEK", "AMD", "AFOX", "ASROCK", "PNY", "NVIDIA", "BRX", "SAPPHIRE", "REVENGER", "PCYES",
)
# Video memory types, tried in this order; the leading spaces are part of the value.
VIDEO_MEMORY_TYPES = ("GDDR6X", "GDDR6", "GDD5", "GDDR 6", " DDR5", " DDR3")


def _alternation(words) -> str:
    return "(" + "|".join(words) + ")"


@dataclass(frozen=True)
class Rule:
    """One parsed column: a pattern, the group to keep, and what no match gives.

    ``kind`` is ``text`` (no match gives ``NOT_INFO``), ``number`` (no match gives 0),
    ``nullable`` (no match gives NULL) or ``raw`` (no match gives '').
    """

    column: str
    pattern: str
    group: int = 1
    kind: str = "text"
    data_type: str = "string"

    def apply(self, title: Column) -> Column:
        hit = F.regexp_extract(title, self.pattern, self.group)
        if self.kind == "text":
            return default_text(hit).alias(self.column)
        if self.kind == "number":
            return default_number(hit, self.data_type).alias(self.column)
        if self.kind == "nullable":
            return hit.try_cast(self.data_type).alias(self.column)
        return hit.alias(self.column)


MOTHERBOARD_RULES = (
    Rule("name_mark", _alternation(MOTHERBOARD_BRANDS)),
    Rule("model", r"((?:TRX|[HBZXAGC])\d{2,3})"),
    Rule("socket", r"(LGA\s?\d{3,4}|AM\d\+?)"),
    Rule("ddr", r"DDR(\d)", kind="number", data_type="bigint"),
)

MEMORY_RULES = (
    Rule("name_mark", _alternation(MEMORY_BRANDS)),
    Rule("mhz", r"(\d+)MHZ", kind="number", data_type="bigint"),
    Rule("gb", r"(\d+)GB", kind="nullable", data_type="bigint"),
    Rule("ddr", r"DDR(\d)", kind="number", data_type="bigint"),
    Rule("latency", r"CL(\d+)", kind="number", data_type="bigint"),
)

PROCESSOR_RULES = (
    Rule("name_mark", r"^(PROCESSADOR\s+[\w\s()/.\-]+)"),
    Rule("model", r"(CORE I\d|RYZEN \d)"),
    Rule("frequency_base", r"(\d+\.\d+)GHZ", kind="number", data_type="double"),
    Rule("cache", r"(\d+)MB", kind="number", data_type="bigint"),
)

VIDEO_CARD_RULES = (
    Rule("name_mark", _alternation(VIDEO_CARD_BRANDS)),
    Rule("model", r"((?:GT|RX|GTX|RTX|TUF|ROG)\s?\d{3,4}(?:XT|SUPER|OC|EVO|GAMING)?)"),
    Rule("gb", r"(\d+)GB", kind="number", data_type="bigint"),
    Rule("memory", _alternation(VIDEO_MEMORY_TYPES)),
)

# Attributes computed by the original transformation but left out of the silver tables.
PROCESSOR_EXTENDED_RULES = (
    Rule("frequencia_turbo", r"\((\d+\.\d+GHZ) MAX TURBO\)", kind="raw"),
    Rule("geracao", r"(\d+ª GERAÇÃO)", kind="raw"),
    Rule("socket", r"(LGA\d+|AM\d+)", kind="raw"),
)
VIDEO_CARD_EXTENDED_RULES = (
    Rule("barramento", r"(\d+BITS)", kind="raw"),
)


def apply_rules(title: Column, rules) -> list[Column]:
    return [rule.apply(title) for rule in rules]
