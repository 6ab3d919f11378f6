"""Reserving classifications: motor peril, property class, peril group, latent flag, event
peril, final property peril and sub-brand.  Each is a searched CASE where the first match
wins; the lists are the business vocabulary of the claims systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of the third-party liability party type.
THIRD_PARTY = ("Third Party liability", "Third-party liability")
# Exposure types that make a third-party motor loss bodily injury.
BODILY_INJURY_TYPES = ("Bodily Injury", "Medical Expenses")
# Motor loss causes reserved under windscreen and under theft.
WINDSCREEN_CAUSE = "Accident - Glass/Windscreen Damage"
THEFT_CAUSES = ("Fire - Fire damage to vehicle", "Theft - Stolen vehicle",
                "Theft - Theft of Keys Only", "Theft - Theft from Vehicle")

# Property loss-cause families.
FIRE_CAUSES = ("Fire", "Lightning", "Explosion")
WATER_CAUSES = ("Escape of Water", "Escape of Oil", "Accidental Discharge of Sprinklers",
                "Leakage Beverage", "Leakage Fuel", "Loss of Oil or Metered Water")
WEATHER_CAUSES = ("Flood", "Storm")
# Sub-causes that mark a latent (disease) claim.
LATENT_SUB_CAUSES = ("Defective Workmanship - Disease", "Disease",
                     "Employers Liability - Industrial Disease", "Public Liability - Disease",
                     "Industrial Disease")
# Liability coverages split out of the general-liability group.
EMPLOYERS_INJURY_COVER = "Employers Liability Commercial - Bodily Injury"
PUBLIC_INJURY_COVERS = ("Public Liability - Bodily Injury", "Products Liability - Bodily Injury")

# Default class-of-business to reserving sub-brand map, and the label for unmapped codes.
DEFAULT_SUB_BRANDS = {"700": "SB03", "730": "SB03", "701": "SB04", "731": "SB04",
                      "740": "SB04", "190": "SB02", "400": "SB02", "414": "SB02",
                      "535": "SB02"}
UNMAPPED_SUB_BRAND = "XXXXX"


def motor_peril(party: Column, exposure_type: Column, cause: Column) -> Column:
    tp = party.isin(*THIRD_PARTY)
    return (F.when(tp & exposure_type.isin(*BODILY_INJURY_TYPES), "BI")
            .when(tp, "TP")
            .when(cause == WINDSCREEN_CAUSE, "Windscreen")
            .when(cause.isin(*THEFT_CAUSES), "Theft")
            .otherwise("AD"))


def property_class(cause: Column, coverage: Column) -> Column:
    return (F.when(cause == "Liability", "GL")
            .when(cause == "Personal Accident/Assault", "PA")
            .when(F.upper(coverage).contains("FINANCIAL LOSS"), "PecL")
            .otherwise("CP"))


def peril_group(cause: Column) -> Column:
    return (F.when(cause == "Liability", "GLIA")
            .when(cause == "Personal Accident/Assault", "PACC")
            .when(cause.isin(*FIRE_CAUSES), "FIRE")
            .when(cause.isin(*WATER_CAUSES), "ESCW")
            .when(cause.isin(*WEATHER_CAUSES), "WTHR")
            .otherwise("SMLP"))


def latent_flag(sub_cause: Column) -> Column:
    return F.when(sub_cause.isin(*LATENT_SUB_CAUSES), 1).otherwise(0)


def event_peril(cause: Column) -> Column:
    """Event-list peril a loss cause can be attributed to (null when none)."""
    return (F.when(cause.isin(*WATER_CAUSES), "EOW")
            .when(cause == "Flood", "FLOOD")
            .when(cause == "Storm", "STORM"))


def final_property_peril(latent: Column, group: Column, coverage: Column,
                         large_event: Column) -> Column:
    return (F.when(latent == 1, "Latents")
            .when((group == "GLIA") & (coverage == EMPLOYERS_INJURY_COVER), "ELOT")
            .when((group == "GLIA") & coverage.isin(*PUBLIC_INJURY_COVERS), "PLIN")
            .when(group == "GLIA", "PLPR")
            .when((group == "ESCW") & (large_event == 1), "EWEVH")
            .when((group == "ESCW") & (large_event == 0), "EWATH")
            .when((group == "WTHR") & (large_event == 1), "FLEVH")
            .when((group == "WTHR") & (large_event == 0), "FLATH")
            .otherwise(group))


def sub_brand(code: Column, mapping: dict[str, str] | None = None,
              fallback: str = UNMAPPED_SUB_BRAND) -> Column:
    m = DEFAULT_SUB_BRANDS if mapping is None else mapping
    if not m:
        return F.lit(fallback)
    lookup = F.create_map(*[F.lit(x) for kv in m.items() for x in kv])
    return F.coalesce(lookup[code], F.lit(fallback))
