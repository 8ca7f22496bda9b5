"""Notices by which texts state their license, with the phrases that must stand in each."""

from __future__ import annotations

# label, notice, phrases without which it is another license or none
NOTICES = [
    ("all-rights-reserved", "All rights reserved.", ["all rights reserved"]),
    ("agpl-3", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, version 3",
     ["gnu affero general public license", "version 3"]),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
     ["apache license version 2 0", "in compliance with the license"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
     ["redistribution and use in source and binary forms", "following conditions are met"]),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License.", ["creative commons attribution 4 0"]),
    ("cc-by", "Licensed under CC BY 4.0.", ["under cc by 4 0"]),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
     ["creative commons attribution noncommercial 4 0"]),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
     ["creative commons attribution sharealike 4 0"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0.", ["under cc by sa"]),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2.", ["gnu general public license version 2"]),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3.", ["gnu general public license version 3"]),
    ("gpl-3", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
     "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
     ["gnu general public license", "either version 3 of the license"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies.",
     ["with or without fee is hereby granted", "appear in all copies"]),
    ("lgpl-3", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, version 3",
     ["gnu lesser general public license", "version 3"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction",
     ["permission is hereby granted free of charge", "to deal in the software without restriction"]),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["mozilla public license v 2 0"]),
    ("unlicense", "This is free and unencumbered software released into the public domain.", ["free and unencumbered software"]),
]
