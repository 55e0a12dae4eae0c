import sys

from ranksmith.cli import main

sys.exit(main())
