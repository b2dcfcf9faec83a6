"""Declared schemas, value lists and descriptions of the maintenance tables.

The staging tables are append-only copies of what the landing files deliver: keys are not
enforced, so several versions of one record may be stored. Every declared column is nullable in
storage; the data-quality checks decide which NULLs are failures.
"""

from __future__ import annotations

from pyspark.sql import types as T

DOMAIN = "manutencao"

ORDENS_SERVICO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("equipamento_id", T.LongType()),
        T.StructField("tecnico_id", T.LongType()),
        T.StructField("tipo_manutencao", T.StringType()),
        T.StructField("prioridade", T.StringType()),
        T.StructField("data_abertura", T.DateType()),
        T.StructField("data_conclusao", T.DateType()),
        T.StructField("horas_parada", T.DoubleType()),
        T.StructField("custo_pecas", T.DoubleType()),
        T.StructField("custo_mao_obra", T.DoubleType()),
        T.StructField("descricao_servico", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

EQUIPAMENTOS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("tag_ativo", T.StringType()),
        T.StructField("nome_equipamento", T.StringType()),
        T.StructField("setor", T.StringType()),
        T.StructField("fabricante", T.StringType()),
        T.StructField("data_instalacao", T.DateType()),
        T.StructField("criticidade", T.StringType()),
    ]
)

TECNICOS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nome_completo", T.StringType()),
        T.StructField("especialidade", T.StringType()),
        T.StructField("telefone", T.StringType()),
        T.StructField("email_corporativo", T.StringType()),
        T.StructField("nivel_experiencia", T.StringType()),
    ]
)

TIPO_MANUTENCAO = T.StructType(
    [
        T.StructField("id_tipo", T.StringType()),
        T.StructField("tipo_manutencao", T.StringType()),
    ]
)

INGESTION_LOGS = T.StructType(
    [
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("domain", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("rows_ingested", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

LANDING_OBJECTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

ARRIVALS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

# Staging tables in the order a load visits them.
STAGING: dict[str, T.StructType] = {
    "equipamentos": EQUIPAMENTOS,
    "tecnicos": TECNICOS,
    "ordens_servico": ORDENS_SERVICO,
    "tipo_manutencao": TIPO_MANUTENCAO,
}

# Columns declared REQUIRED by the source schemas (checked, never enforced on write).
REQUIRED: dict[str, tuple[str, ...]] = {
    "equipamentos": ("id", "tag_ativo", "nome_equipamento", "setor", "fabricante",
                     "data_instalacao", "criticidade"),
    "tecnicos": ("id", "nome_completo", "especialidade", "telefone", "email_corporativo",
                 "nivel_experiencia"),
    "ordens_servico": ("id", "equipamento_id", "tecnico_id", "tipo_manutencao", "prioridade",
                       "data_abertura", "horas_parada", "custo_pecas", "custo_mao_obra",
                       "status"),
    "tipo_manutencao": ("id_tipo", "tipo_manutencao"),
}

# Documented values of the categorical columns, in composed Unicode (NFC).
MAINTENANCE_TYPES = ("Preventiva", "Corretiva", "Preditiva")
PRIORITIES = ("Baixa", "Média", "Alta", "Emergencial")
ORDER_STATUSES = ("Finalizada", "Em Andamento", "Aguardando Peças", "Cancelada")
SECTORS = ("Produção", "Utilidades", "Logística", "Administrativo", "Infraestrutura")
CRITICALITIES = ("A", "B", "C")
SPECIALITIES = ("Mecânica", "Elétrica", "Hidráulica", "Refrigeração", "Automação")
EXPERIENCE_LEVELS = ("Junior", "Pleno", "Senior")

DOCUMENTED_VALUES: dict[tuple[str, str], tuple[str, ...]] = {
    ("ordens_servico", "tipo_manutencao"): MAINTENANCE_TYPES,
    ("ordens_servico", "prioridade"): PRIORITIES,
    ("ordens_servico", "status"): ORDER_STATUSES,
    ("equipamentos", "setor"): SECTORS,
    ("equipamentos", "criticidade"): CRITICALITIES,
    ("tecnicos", "especialidade"): SPECIALITIES,
    ("tecnicos", "nivel_experiencia"): EXPERIENCE_LEVELS,
}

FINISHED = "Finalizada"
CORRECTIVE = "Corretiva"


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


# Descriptions stored with the derived tables.
TABLE_DESCRIPTIONS: dict[str, str] = {
    "int_ordens_servico_enriched": "One row per work order (latest version) with the attributes "
    "of its equipment and technician; the base of every mart.",
    "int_tipo_manutencao": "Maintenance-type lookup copied as staged, duplicates included.",
    "int_equipamentos_parada": "Downtime measures per equipment id over deduplicated work orders.",
    "fct_equipamentos_parada": "Downtime and recurrence per equipment, highest total downtime "
    "first.",
    "fct_facilities_custos": "Maintenance cost per plant sector, opening month and maintenance "
    "type.",
    "fct_tecnicos_performance": "Finished orders, labour cost and mean downtime per technician.",
}

COLUMN_DESCRIPTIONS: dict[str, str] = {
    "id": "Work order key.",
    "equipamento_id": "Equipment key (references equipamentos.id).",
    "tecnico_id": "Technician key (references tecnicos.id).",
    "tipo_manutencao": "Maintenance type: Preventiva, Corretiva or Preditiva.",
    "prioridade": "Priority: Baixa, Média, Alta or Emergencial.",
    "data_abertura": "Date the work order was opened.",
    "data_conclusao": "Date the work order was closed; NULL while open.",
    "horas_parada": "Equipment downtime in hours.",
    "custo_pecas": "Parts cost.",
    "custo_mao_obra": "Labour cost.",
    "descricao_servico": "Free-text description of the service.",
    "status": "Finalizada, Em Andamento, Aguardando Peças or Cancelada.",
    "nome_equipamento": "Equipment name.",
    "setor": "Plant sector of the equipment.",
    "criticidade": "Equipment criticality: A (high), B or C (low).",
    "tag_ativo": "Asset tag of the equipment.",
    "nome_completo": "Technician's full name.",
    "especialidade": "Technician's speciality.",
    "nivel_experiencia": "Technician's experience level: Junior, Pleno or Senior.",
    "id_tipo": "Maintenance-type key.",
    "total_os": "Number of work orders.",
    "total_os_corretivas": "Number of corrective work orders.",
    "horas_parada_total": "Total downtime hours.",
    "mttr": "Mean time to repair in hours, over finished work orders.",
    "taxa_recorrencia": "Share of corrective work orders among all work orders.",
    "ano_mes": "First day of the month the work order was opened.",
    "custo_pecas_total": "Sum of parts cost.",
    "custo_mao_obra_total": "Sum of labour cost.",
    "custo_total": "Sum over work orders of parts plus labour cost.",
    "custo_medio_por_os": "Mean of parts plus labour cost per work order.",
    "total_os_concluidas": "Number of finished work orders.",
    "custo_mao_obra_medio": "Mean labour cost per work order.",
    "tempo_medio_atendimento": "Mean downtime hours over the technician's work orders.",
}
