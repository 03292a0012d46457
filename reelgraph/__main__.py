import sys

from reelgraph.cli import main

sys.exit(main())
