import sys

from sunledger.cli import main

sys.exit(main())
