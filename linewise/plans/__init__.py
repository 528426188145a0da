"""The jobs, one module per log family (words, music, calls, weather, temperatures, payroll,
patents, patients, graph). Each job takes the raw line table; ``*_from_tables`` variants read it
from a folder of Parquet tables, and ``*_SQL`` constants state the same result in DuckDB SQL."""
