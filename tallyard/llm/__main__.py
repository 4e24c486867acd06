"""CLI entry point for the corpus operators: `python -m tallyard.llm COMMAND`."""

from tallyard.cli import main
from tallyard.llm import jobs

COMMANDS = {
    "cut-repeats": jobs.cut_repeats,
    "dedup-exactly": jobs.dedup_exactly,
    "list-similar": jobs.list_similar,
    "dedup-by-minhash": jobs.dedup_by_minhash,
    "shard": jobs.shard,
    "score-texts": jobs.score_texts,
    "apply-model": jobs.apply_model,
    "identify-languages": jobs.identify_languages,
    "apply-filters": jobs.apply_filters,
    "mix": jobs.mix,
    "encode": jobs.encode,
    "decode": jobs.decode,
    "list-licences": jobs.list_licences,
    "find-neighbours": jobs.find_neighbours,
}

if __name__ == "__main__":
    main(commands=COMMANDS, program="tallyard.llm")
