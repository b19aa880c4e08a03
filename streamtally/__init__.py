"""streamtally: windowed counts over landed JSON record files, and health
analytics over the progress records and metric samples that streaming jobs
emit, as Spark DataFrame operators."""
from streamtally.schemas import POSTAL_FIELDS, POSTAL_SCHEMA, PROGRESS_SCHEMA
from streamtally.session import build_session, checkpoint_root, work_folder

__all__ = [
    
    
    "POSTAL_FIELDS", "POSTAL_SCHEMA", "PROGRESS_SCHEMA",
    "build_session", "checkpoint_root", "work_folder",
]
