import sys

from perkmill.cli import main

sys.exit(main())
