"""``python -m txnrisk <job> ...``: run one job from the command line."""

from txnrisk.cli import main

main()
