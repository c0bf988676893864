"""Operators that turn crawled pages and raw documents into training data for language models."""

from rulesift.llm.exact_dedup import (
    DigestIndex,
    confirm_copies,
    drop_exact_copies,
    exact_copies,
    fingerprint,
)
from rulesift.llm.extraction import extract_main_text
from rulesift.llm.jaccard import drop_near_copies, near_copies, similar_pairs
from rulesift.llm.language import fit_languages, predict_languages
from rulesift.llm.mixing import mix_sources, plan_mix
from rulesift.llm.neighbours import nearest_neighbours
from rulesift.llm.packing import assemble_sequences, pack_documents
from rulesift.llm.quality import fit_quality, keep_good, score_quality
from rulesift.llm.secret_scan import find_secrets, redact_secrets
from rulesift.llm.warc import (
    archived_pages,
    assemble_captures,
    read_records,
    write_warc,
)

__all__ = [
    "DigestIndex",
    "archived_pages",
    "assemble_captures",
    "assemble_sequences",
    "confirm_copies",
    "drop_exact_copies",
    "drop_near_copies",
    "exact_copies",
    "extract_main_text",
    "find_secrets",
    "fingerprint",
    "fit_languages",
    "fit_quality",
    "keep_good",
    "mix_sources",
    "near_copies",
    "nearest_neighbours",
    "pack_documents",
    "plan_mix",
    "predict_languages",
    "read_records",
    "redact_secrets",
    "score_quality",
    "similar_pairs",
    "write_warc",
]
