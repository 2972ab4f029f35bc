import sys

from revtide.cli import main

sys.exit(main())
