"""Each query against its reference SQL, evaluated by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duckdb_result
from lightmaps.plans import  light

CASES = [
    ("light_table_s1", light.light_table_s1, light.LIGHT_TABLE_S1_SQL),
    ("error_table_s1", light.error_table_s1, light.ERROR_TABLE_S1_SQL),
    ("light_table_s2", light.light_table_s2, light.LIGHT_TABLE_S2_SQL),
    ("light_table_s2_gated", light.light_table_s2_gated, light.LIGHT_TABLE_S2_GATED_SQL),
    ("light_table_s1_new", light.light_table_s1_new, light.LIGHT_TABLE_S1_NEW_SQL),
    ("light_table_s2_new", light.light_table_s2_new, light.LIGHT_TABLE_S2_NEW_SQL),
    ("error_table_s2", light.error_table_s2, light.ERROR_TABLE_S2_SQL),
    ("error_table_s2_gated", light.error_table_s2_gated, light.ERROR_TABLE_S2_GATED_SQL),
    ("normalised_pmt_samples", light.normalised_pmt_samples, light.NORMALISED_PMT_SAMPLES_SQL),
    ("voxel_distinct_charges", light.voxel_distinct_charges, light.VOXEL_DISTINCT_CHARGES_SQL),
    ("voxelise_vertices", light.voxelise_vertices, light.VOXELISE_VERTICES_SQL),
    ("voxel_event_counts", light.voxel_event_counts, light.VOXEL_EVENT_COUNTS_SQL),
    ("voxel_grid", light.voxel_grid, light.VOXEL_GRID_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, campaign_dir, name, job, sql):
    assert_same(job(spark, campaign_dir), duckdb_result(campaign_dir, sql))
