"""Entry point for ``python -m tablon.llm JOB DATA_DIR [options]``."""

from tablon.cli import OPTION_HELP, main
from tablon.llm.jobs import JOBS

CORPUS_OPTION_HELP = {
    "key": "secret that the pseudonyms depend on, and that restores the originals",
    "tokenizer_file": "vocabulary file of the tokenizers library, in place of the one in TOKENIZER_DIR",
}

if __name__ == "__main__":
    main(jobs=JOBS, option_help=OPTION_HELP | CORPUS_OPTION_HELP)
