import sys

from cytospark.cli import main

sys.exit(main())
