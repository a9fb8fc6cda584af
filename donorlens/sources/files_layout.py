"""Folder layout of landed bulk files: one sub-folder per dataset."""

# Sub-folder of the landing folder that receives each dataset's files.
LANDING_FOLDERS = {"indiv": "indiv", "cm": "cm", "cn": "cn"}
