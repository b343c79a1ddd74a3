"""Schemas and type codes for the stored tables and input staging tables."""

TABLE_SCHEMAS = {
    "consorcio": "id bigint, nombre string, domicilio string, cuit string",
    "persona": (
        "dni bigint, nombre string, apellido string, email string, nro_telefono string, "
        "cvu_o_cbu string, id_tipo_persona int"
    ),
    "unidad_funcional": (
        "id bigint, id_consorcio bigint, nro_uf int, piso string, depto string, "
        "coeficiente decimal(5,2), dni_persona bigint"
    ),
    "expensa": (
        "id bigint, id_consorcio bigint, anio int, mes int, primer_fecha_vto date, "
        "segunda_fecha_vto date"
    ),
    "gasto": (
        "id bigint, id_expensa bigint, id_tipo_gasto int, importe decimal(18,2), "
        "concepto string, cuota_actual int, total_cuotas int"
    ),
    "pago": "id bigint, id_uf bigint, fecha date, importe decimal(18,2), recibido timestamp_ntz",
    "cotizacion": "fecha date, valor decimal(12,4)",
    "archivo_personas": "id_linea bigint, archivo string, nro_linea int, entrega int, linea string",
    "archivo_maestros": "id_linea bigint, archivo string, nro_linea int, tipo string, linea string",
    "archivo_vinculos": "id_linea bigint, archivo string, nro_linea int, linea string",
    "archivo_pagos": (
        "id_linea bigint, archivo string, nro_linea int, recibido timestamp_ntz, linea string"
    ),
    "archivo_gastos": "id_archivo bigint, tipo string, contenido string",
}

# Codes for gasto.id_tipo_gasto and their labels, in report order.
ORDINARY, EXTRAORDINARY = 0, 1
EXPENSE_TYPES = {ORDINARY: "Ordinario", EXTRAORDINARY: "Extraordinario"}

# Codes for persona.id_tipo_persona.
TENANT, OWNER = 0, 1

# Maps ordinary charge categories, as spelled in the monthly files, to column names.
CATEGORIES = {
    "BANCARIOS": "bancarios",
    "LIMPIEZA": "limpieza",
    "ADMINISTRACION": "administracion",
    "SEGUROS": "seguros",
    "GASTOS GENERALES": "gastos_generales",
    "SERVICIOS PUBLICOS-Agua": "agua",
    "SERVICIOS PUBLICOS-Luz": "luz",
}
