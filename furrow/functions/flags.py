"""Anomaly flags and severity grades for sensor readings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions.numeric import col

# Valid bands of the three tested metrics: a reading strictly outside is flagged.
MOISTURE_BAND = (12.0, 43.0)
TEMPERATURE_BAND = (16.0, 33.0)
HUMIDITY_BAND = (42.0, 88.0)


def outside(c: Column | str, lo: float, hi: float) -> Column:
    """1 when strictly below lo or above hi, else 0; NULL gives 0."""
    c = col(c)
    return F.when((c < F.lit(lo)) | (c > F.lit(hi)), F.lit(1)).otherwise(F.lit(0)).cast("long")


@dataclass(frozen=True)
class SeverityRule:
    """Severity thresholds: Critical when moisture < critical_moisture or temperature >
    critical_temp; otherwise Warning when moisture < warning_moisture or temperature >
    warning_temp; otherwise Normal. Humidity does not enter the grade."""

    critical_moisture: float = 14.0
    critical_temp: float = 32.0
    warning_moisture: float = 18.0
    warning_temp: float = 30.0


DEFAULT_SEVERITY = SeverityRule()
# The thresholds stated in the project's prose description, offered as a preset.
PROSE_SEVERITY = SeverityRule(critical_moisture=12.0, critical_temp=33.0)


def severity(moisture: Column | str, temperature: Column | str, rule: SeverityRule = DEFAULT_SEVERITY) -> Column:
    m, t = col(moisture), col(temperature)
    return (
        F.when((m < rule.critical_moisture) | (t > rule.critical_temp), F.lit("Critical"))
        .when((m < rule.warning_moisture) | (t > rule.warning_temp), F.lit("Warning"))
        .otherwise(F.lit("Normal"))
    )


def is_critical(moisture: Column | str, temperature: Column | str, rule: SeverityRule = DEFAULT_SEVERITY) -> Column:
    m, t = col(moisture), col(temperature)
    return F.coalesce((m < rule.critical_moisture) | (t > rule.critical_temp), F.lit(False))
