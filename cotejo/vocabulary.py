"""String constants used in documents, the data dictionary and reports.

Report consumers and downstream filters depend on these exact values.
"""

# Results of comparing two values.
EQUAL = "IGUAL"
FORMAT_ONLY = "DIFERENTE_FORMATO"
DIFFERENT = "DIFERENTE"

# Lookup statuses.
FOUND = "ENCONTRADO"
NOT_FOUND = "NO_ENCONTRADO"
TABLE_NOT_FOUND = "TABLA_NO_EXISTE"
COLUMN_NOT_FOUND = "COLUMNA_NO_EXISTE"
NO_ORIGIN = "VALOR_SOLO_EN_PRECARGA"
UNMAPPED = "SIN_MAPEO"
LOOKUP_ERRORS = (TABLE_NOT_FOUND, COLUMN_NOT_FOUND)

# Placeholder values used in reports.
NULL_MARKER = "NULL"
NO_RESULT_MARKER = "Sin resultados"
NO_CANDIDATE_MARKER = "SIN_RESULTADOS"
UNAVAILABLE_MARKER = "NO_DISPONIBLE"
ERROR_MARKER = "ERROR"

# Pipeline layers.
SILVER_LAYER = "SILVER"
GOLD_LAYER = "ORO"
JSON_LAYER = "JSON"

# Dictionary entry types.
ORIGINAL = "ORIGINAL"
ADDITIONAL = "ADICIONAL"

# Source section of a field within a declaration, for fields outside a named array.
FROM_FIELD_LIST = "Campos_Directos"
FROM_PAYMENT_STATUS = "Metadato_SAT"
FROM_ATTRIBUTE = "CampoDirecto"

# Special field keys, and the prefix used to build a column name from a key.
OPERATION_KEY = "24006"
PAYMENT_STATUS_KEY = "IdEstatusPago"
KEY_PREFIX = "SAT_"

# Silver table preparation statuses.
TABLE_READY = "ok"
TABLE_UNKNOWN = "tabla_inexistente"
TABLE_MISSING_KEYS = "faltan_llaves"
TABLE_UNREADABLE = "error_lectura"
VIEW_FAILED = "error_vista"

# File fetch statuses and overall run statuses.
FILE_OK = "OK"
FILE_EMPTY = "EMPTY"
FILE_MISSING = "MISSING"
RUN_DONE = "DONE"
RUN_FAILED = "FAILED"

# Status, reason and message for a document without fields.
UNPROCESSED = "NO_PROCESADO"
NO_KEY_FIELDS = "SIN_CAMPOS_CLAVE"
UNPROCESSED_MESSAGE = (
    'JSON "%s" (RFC: %s) NO FUE PROCESADO YA QUE NO TIENE CAMPOS CLAVE PARA VALIDAR.'
)
