"""Loading surveys in one run or several, also after a run that broke off."""

from __future__ import annotations

import pytest

from furrow.plans import survey_loads
from furrow.plans.jobs import WarehouseInputs
from furrow.plans.survey_loads import SurveyLoads
from furrow.session import run_folder
from furrow.sources.warehouse import Warehouse


def _rows(df):
    return sorted(map(str, df.collect()))


def test_one_load_or_several_leave_the_same_tables(spark, odd_dir, monkeypatch):
    w = WarehouseInputs(spark, odd_dir)
    clean, day = w.clean_survey, "timestamp >= '2024-01-01'"
    at_once, in_parts = (Warehouse(spark, run_folder(spark, "surveys-test")) for _ in range(2))
    history = _rows(SurveyLoads(at_once, w.regions, w.loaded_at).run(clean))
    loads = SurveyLoads(in_parts, w.regions, w.loaded_at)
    loads.run(clean.where(f"NOT coalesce({day}, false)"))
    # The second load breaks off after its harvests were added.
    with monkeypatch.context() as patch:
        patch.setattr(survey_loads, "build_dim_farms", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.run(clean)
    for _ in range(2):
        assert _rows(SurveyLoads(in_parts, w.regions, w.loaded_at).run(clean)) == history
        harvests = [_rows(t.read("fact_yield").drop("yield_id")) for t in (at_once, in_parts)]
        assert harvests[0] == harvests[1] and len(harvests[0]) == clean.count()
        assert _rows(in_parts.read("dim_farms").select("farm_id")) == _rows(at_once.read("dim_farms").select("farm_id"))
