"""Shared pieces of the reference SQL that tests run on DuckDB against the job outputs.

The reference SQL restates each query's result in plain SQL over the campaign
tables (registered as views under their table names), so the Spark plans can
be checked against an independent engine.  The fragments here mirror the
semantics of :mod:`lightmaps.functions` exactly: right-closed bins checked
against their edges, whole-number parsing of settings, and copies removed.
"""

from __future__ import annotations

from lightmaps.presets import NPHOTONS_KEY, NUM_EVENTS_KEY, Axis, Grid


def num(v: float) -> str:
    """A double literal DuckDB will not read as a decimal."""
    return f"CAST({float(v)!r} AS DOUBLE)"


def right_closed(col: str, ax: Axis) -> str:
    """Right-closed bin index of ``col`` on ``ax`` (first bin closed), null off the grid."""
    lo, w = num(ax.lo), num(ax.width)
    g = f"greatest(CAST(ceil(({col} - {lo}) / {w}) AS BIGINT) - 1, 0)"
    fixed = (f"CASE WHEN {col} <= {lo} + {g} * {w} AND {g} > 0 THEN {g} - 1 "
             f"WHEN {col} > {lo} + ({g} + 1) * {w} THEN {g} + 1 ELSE {g} END")
    return (f"(CASE WHEN {col} >= {lo} AND {col} <= {num(ax.hi)} AND NOT isnan({col}) "
            f"THEN least({fixed}, {ax.n - 1}) END)")


def left_closed(col: str, ax: Axis) -> str:
    """Left-closed bin index of ``col`` on ``ax`` (last bin closed), null off the grid."""
    lo, w = num(ax.lo), num(ax.width)
    g = f"CAST(floor(({col} - {lo}) / {w}) AS BIGINT)"
    fixed = (f"CASE WHEN {col} < {lo} + {g} * {w} THEN {g} - 1 "
             f"WHEN {col} >= {lo} + ({g} + 1) * {w} THEN {g} + 1 ELSE {g} END")
    return (f"(CASE WHEN {col} >= {lo} AND {col} <= {num(ax.hi)} AND NOT isnan({col}) "
            f"THEN least(greatest({fixed}, 0), {ax.n - 1}) END)")


def centre(index: str, ax: Axis) -> str:
    return f"({num(ax.lo)} + CAST({index} AS DOUBLE) * {num(ax.width)} + {num(ax.width / 2)})"


def whole(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.]0*)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS BIGINT) END)")


def _setting(key: str, name: str) -> str:
    hit = f"param_key = '{key}'"
    return (f"CASE WHEN count(*) FILTER (WHERE {hit} AND {whole('param_value')} IS NULL) = 0 "
            f"AND min({whole('param_value')}) FILTER (WHERE {hit}) = max({whole('param_value')}) FILTER (WHERE {hit}) "
            f"THEN min({whole('param_value')}) FILTER (WHERE {hit}) END AS {name}")


# Per-file run parameters: photon count and stated event count as whole numbers.
RUN_PARAMS = (f"SELECT file_id, {_setting(NPHOTONS_KEY, 'nphotons')}, {_setting(NUM_EVENTS_KEY, 'num_events')} "
              f"FROM configuration GROUP BY file_id")


def samples_cte(campaign: str, grid: Grid, axes: tuple[str, ...], required: tuple[str, ...] | None = None,
                files_filter: str = "TRUE") -> str:
    """CTEs ending in ``samples(file_id, event_id, sensor_id, q, i<axis>...)`` for a light-table campaign."""
    required = axes if required is None else required
    ax = grid.axes()
    idx = ", ".join(f"{right_closed('initial_' + a, ax[a])} AS i{a}" for a in ax)
    need = " AND ".join(f"b.i{a} IS NOT NULL" for a in required) or "TRUE"
    keep = ", ".join(f"b.i{a}" for a in axes)
    return f"""
files AS (SELECT file_id FROM run_files WHERE campaign = '{campaign}' AND {files_filter}),
params AS ({RUN_PARAMS}),
photons AS (SELECT p.file_id, p.nphotons FROM params p JOIN files USING (file_id) WHERE p.nphotons IS NOT NULL),
resp AS (SELECT DISTINCT r.file_id, r.event_id, r.sensor_id, r.time_bin, r.charge FROM sns_response r
         JOIN files USING (file_id) WHERE r.sensor_id IN (SELECT sensor_id FROM pmts)),
charges AS (SELECT file_id, event_id, sensor_id, CAST(sum(charge) AS BIGINT) AS charge FROM resp
            GROUP BY file_id, event_id, sensor_id HAVING sum(charge) IS NOT NULL),
parts AS (SELECT DISTINCT p.file_id, p.event_id, p.particle_id, p.initial_x, p.initial_y, p.initial_z
          FROM particles p JOIN files USING (file_id)),
binned AS (SELECT file_id, event_id, {idx} FROM parts),
samples AS (SELECT c.file_id, c.event_id, c.sensor_id,
                   CAST(c.charge AS DOUBLE) / CAST(ph.nphotons AS DOUBLE) AS q, {keep}
            FROM charges c JOIN binned b USING (file_id, event_id) JOIN photons ph USING (file_id)
            WHERE {need})"""


def pivot_columns(value: str, ids: list[int], prefix: str) -> str:
    """``max(CASE WHEN sensor_id = s THEN value END) AS prefix_s`` for each id, in id order."""
    return ", ".join(f"max(CASE WHEN sensor_id = {s} THEN {value} END) AS {prefix}_{s}" for s in ids)


def total_column(ids: list[int], prefix: str) -> str:
    return " + ".join(f"coalesce({prefix}_{s}, 0.0)" for s in ids) + f" AS {prefix}_total"
