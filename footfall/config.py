"""Names and defaults shared by every job."""

# Topic words and exchange the system publishes under.
NAMESPACE = "campusnet"
EXCHANGE = "campusnet.data"
SNAPSHOT_WORD = "coletor"
HISTORY_WORD = "historico"
COUNTS_WORD = "frequencia"

# Presence: window period and expiry, in seconds.
PERIOD_S = 60
EXPIRY_S = 10

# Rows stamped before this instant come from sensors without a clock
# (they carry seconds since boot).
CLOCK_EPOCH_S = 978_307_200  # 2001-01-01 00:00 UTC

# Label of sightings whose address is not in the registry.
UNKNOWN_TYPE = "unknown"

# Labels the original consumer gave unregistered devices, in turn.
ALTERNATE_LABELS = ("Aluno", "Professor")

# Serial every display sent before displays had their own.
LEGACY_DISPLAY_SERIAL = "000000"

# Slots a display divides among person types.
DISPLAY_SLOTS = 10
