"""Small hand-made campaigns written as Parquet folders for the tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from lightmaps.schemas import TABLES

PMT_ROWS = [(0, 0.0, 0.0, 1), (1, 10.0, 0.0, 1), (2, 0.0, 10.0, 1)]


def write_campaign(spark, tables: dict[str, list[dict]]) -> str:
    """Write each table (rows as dicts; absent columns are null) with its declared schema."""
    root = tempfile.mkdtemp(prefix="campaign-")
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def run_file(file_id, campaign, job=None, name=None, written="2026-01-01 00:00:00"):
    import datetime as dt
    return {"file_id": file_id, "campaign": campaign, "file_name": name or f"{campaign}_{file_id}_0.sim.h5",
            "job_index": file_id if job is None else job, "first_event": 0,
            "written_at": dt.datetime.fromisoformat(written)}


def settings(file_id, nphotons, num_events="100"):
    rows = [{"file_id": file_id, "param_key": "num_events", "param_value": num_events}]
    if nphotons is not None:
        rows.append({"file_id": file_id, "param_key": "/Generator/ScintGenerator/nphotons", "param_value": nphotons})
    return rows


def particle(file_id, event_id, x, y, z, particle_id=1):
    return {"file_id": file_id, "event_id": event_id, "particle_id": particle_id, "initial_x": x,
            "initial_y": y, "initial_z": z, "particle_name": "opticalphoton", "primary": particle_id == 1}


def response(file_id, event_id, sensor_id, time_bin, charge):
    return {"file_id": file_id, "event_id": event_id, "sensor_id": sensor_id, "time_bin": time_bin,
            "charge": charge}


def sensor(sensor_id, x, y, active=1):
    return {"sensor_id": sensor_id, "x": x, "y": y, "active": active, "channel_id": sensor_id,
            "adc_to_pes": 1.0, "sigma": 1.0, "noise_rms": 1.0, "pmt_label": f"PMT{sensor_id}"}
