"""Run a corpus job from the command line: ``python -m tablewright.llm JOB FOLDER [--out FOLDER]``."""

from tablewright import llm
from tablewright.__main__ import main

if __name__ == "__main__":
    main(subjects={"corpus": {name: getattr(llm, name) for name in llm.__all__}})
