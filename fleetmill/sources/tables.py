"""Schemas and reader for the raw tables, each stored as ``<name>.parquet`` (a file or a directory of files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LINEAGE_SCHEMA = "origen_file string, origen_hoja string, loaded_at timestamp_ntz"

SCHEMAS = {
    "haulage_records": (
        "tiquete bigint, tractor string, fecha_de_movimiento string, peso_neto string, operacion string, "
        "unidad_operacion string, distancia string, unidad_distancia string, tipo_ruta string, clima string, "
        f"observaciones string, {_LINEAGE_SCHEMA}"
    ),
    "work_orders": (
        "orden bigint, equipo string, clase_de_orden string, fecha_inicio string, fecha_fin string, mes string, "
        "ano string, tipo_averia string, componente string, centro_trabajo string, costo string, "
        f"orden_superior bigint, texto string, {_LINEAGE_SCHEMA}"
    ),
    "failure_notices": "aviso bigint, equipo string, fecha_aviso string, prioridad string, orden bigint, texto string",
    "machine_events": (
        "evento_id bigint, tractor string, momento timestamp_ntz, tipo string, causa string, received_at timestamp_ntz"
    ),
    "equipment_master": "activo_id bigint, equipo string, modelo string, fecha_alta date, capacidad_t double",
    "unit_factors": "unidad string, unidad_base string, factor double",
    "workshop_capacity": "cupo_id bigint, centro_trabajo string, periodo date, cupos int",
    "downtime_costs": "modelo string, costo_hora double",
    "workbook_files": "file_name string, kind string, content binary",
    "csv_files": "file_name string, kind string, content string",
    "sheet_rows": "file_name string, kind string, sheet_no int, sheet_name string, row_no int, cells array<string>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with an explicit schema, so that no file is opened before the first action."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
